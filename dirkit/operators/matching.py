"""Order-dependent deduplication and grouping as iterative Spark jobs.

:func:`greedy_accept` reproduces a sequential rule -- "walk the rows in order and
accept a row unless an earlier *accepted* row shares one of its keys" -- without
a sequential loop.  Each round accepts every undecided row that comes first
among the undecided rows for each of its keys (such a row is certainly accepted
by the sequential rule), then rejects the undecided rows sharing a key with a
newly accepted row.  Rows are only ever decided the way the sequential walk
decides them, and each round decides at least the earliest undecided row.  On
real data a handful of rounds suffice; each round's state is written to the
checkpoint folder so lineage stays short and a lost executor recomputes one
round only.  The round folders are removed once the result is written.

:func:`connected_groups` labels the connected components of a bipartite
row-key graph by minimum-label propagation with pointer jumping, also round by
round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dirkit.operators.sizing import left_join_spreading_nulls
from dirkit.sources.storage import ScratchFolders, materialize


def greedy_accept(rows: DataFrame, order_col: str, keys: Sequence[str]) -> DataFrame:
    """Rows accepted by the sequential rule over ``order_col`` (unique, sortable)
    where rows conflict when they share a non-NULL value of any of ``keys``.

    Returns the accepted rows (all input columns).  A NULL key conflicts with
    nothing, and rows without a key are spread over many tasks rather than
    meeting in one; a key with very many rows is reduced by partial
    aggregation before its shuffle.
    """
    # The first round reads its input once per key and again for the
    # anti-join; writing it once keeps an upstream pipeline from running
    # that many times.
    scratch = ScratchFolders(rows.sparkSession)
    undecided = scratch.write(rows, "greedy-input")
    accepted: DataFrame | None = None
    while True:
        ready = undecided
        for k in keys:
            first = (undecided.where(F.col(k).isNotNull()).groupBy(k)
                     .agg(F.min(order_col).alias("_first")))
            ready = (left_join_spreading_nulls(ready, first, k, spread_by=order_col)
                     .where(F.col(k).isNull() | (F.col(order_col) == F.col("_first")))
                     .drop("_first"))
        winners = scratch.write(ready, "greedy-winners")
        accepted = winners if accepted is None else accepted.unionByName(winners)
        remaining = undecided.join(winners.select(order_col), order_col, "left_anti")
        for k in keys:
            taken = winners.where(F.col(k).isNotNull()).select(k).distinct()
            remaining = left_join_spreading_nulls(remaining, taken, k, spread_by=order_col,
                                                  how="left_anti")
        undecided = scratch.write(remaining.select(*rows.columns), "greedy-undecided")
        if undecided.isEmpty():
            result = materialize(accepted, "greedy-accepted")
            scratch.remove_all()
            return result


def connected_groups(links: DataFrame, node_col: str, key_col: str) -> DataFrame:
    """Connected components of the graph in which nodes sharing a key value are
    linked.  ``links`` holds (node, key) pairs with non-NULL keys.  Returns
    (node, group_id) for every node in ``links``, ``group_id`` being the
    smallest node id of its component.

    Each round, every key takes the smallest label among its nodes and every
    node the smallest label among its keys (hooking); then every node takes
    the label of the node its label names, when smaller (pointer jumping).
    Labels are always node ids of the same component and only decrease, so
    the loop stops exactly when every component carries its smallest id.
    Pointer jumping shortens chains of labels geometrically, so a long chain
    of shared keys needs a number of rounds logarithmic, not linear, in its
    length.
    """
    scratch = ScratchFolders(links.sparkSession)
    pairs = scratch.write(links.select(node_col, key_col).distinct(), "cc-links")
    labels = pairs.select(node_col).distinct().withColumn("label", F.col(node_col))
    while True:
        key_label = pairs.join(labels, node_col).groupBy(key_col).agg(F.min("label").alias("kl"))
        proposed = (pairs.join(key_label, key_col).groupBy(node_col)
                    .agg(F.min("kl").alias("nl")))
        hooked = (labels.join(proposed, node_col, "left")
                  .select(node_col, F.col("label").alias("_old"),
                          F.least("label", F.coalesce("nl", "label")).alias("label")))
        parents = hooked.select(F.col(node_col).alias("_parent"), F.col("label").alias("_pl"))
        jumped = hooked.join(parents, F.col("label") == F.col("_parent"), "left").select(
            node_col, "_old", F.least("label", F.coalesce("_pl", "label")).alias("label"))
        updated = scratch.write(
            jumped.select(node_col, "label", (F.col("label") < F.col("_old")).alias("changed")),
            "cc-labels")
        if updated.where("changed").isEmpty():
            scratch.remove_all(keep=updated)
            return updated.select(node_col, F.col("label").alias("group_id"))
        labels = updated.select(node_col, "label")
