"""Provider rating summaries kept current from the request log as a stream.

Each micro-batch folds its 'rate' requests into a per-(user, provider) state
with order-independent aggregates -- the applied request with the highest seq
per pair, and the pair's first seq and time -- so redelivered or late requests
and any split into batches give the same state.  A provider's summary depends
only on its own ratings and pairs, so each batch recomputes the summary of the
providers it touches.

State and summary are split into buckets by a hash of the provider id.  A batch
reads and rewrites only the buckets of its providers; its version is a list of
the newest folder of every bucket (:mod:`dirkit.streaming.buckets`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dirkit.operators.changes import apply_rating_submissions, batch
from dirkit.operators.listings import rating_summary
from dirkit.sources.storage import materialize
from dirkit.sources.versions import latest_version, new_version_folder
from dirkit.streaming.buckets import BucketedVersion

PAIR_COLUMNS = ("user_id", "provider_id", "seq", "ts", "score", "comment")


def _applied(requests: DataFrame, users: DataFrame, providers: DataFrame) -> DataFrame:
    """The batch's rate requests that apply (known user and provider, score 1..5,
    comment of at most 1000 characters), one per seq."""
    r = batch(requests, "rate")
    r = r.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    r = r.join(providers.select(F.col("id").alias("provider_id")), "provider_id", "left_semi")
    return r.where(F.col("score").between(1, 5)
                   & (F.coalesce(F.char_length("comment"), F.lit(0)) <= 1000))


def fold_pairs(previous: DataFrame | None, applied: DataFrame) -> DataFrame:
    """Per pair: the latest request (by seq) and the earliest one; associative
    and idempotent, so replays and redeliveries change nothing."""
    rows = applied.select(*PAIR_COLUMNS)
    last = rows.select("user_id", "provider_id", F.col("seq").alias("last_seq"), "score", "comment",
                       F.col("seq").alias("first_seq"), F.col("ts").alias("first_ts"))
    if previous is not None:
        last = previous.unionByName(last)
    return last.groupBy("user_id", "provider_id").agg(
        F.max("last_seq").alias("last_seq"),
        F.max_by(F.struct("score", "comment"), "last_seq").alias("v"),
        F.min("first_seq").alias("first_seq"), F.min_by("first_ts", "first_seq").alias("first_ts")
    ).select("user_id", "provider_id", "last_seq", F.col("v.score").alias("score"),
             F.col("v.comment").alias("comment"), "first_seq", "first_ts")


def summary_from_pairs(pairs: DataFrame, ratings: DataFrame, users: DataFrame,
                       providers: DataFrame) -> DataFrame:
    """Rating summary over the ratings table that merging ``pairs`` produces."""
    as_requests = pairs.select(
        F.col("last_seq").alias("seq"), F.col("first_ts").alias("ts"), F.lit("rate").alias("action"),
        "user_id", "provider_id", "score", "comment")
    firsts = pairs.select(F.col("first_seq").alias("seq"), F.col("first_ts").alias("ts"),
                          F.lit("rate").alias("action"), "user_id", "provider_id", "score", "comment")
    merged = apply_rating_submissions(ratings, users, providers,
                                      as_requests.unionByName(firsts)).tables["ratings"]
    return rating_summary(providers, merged)


def updated_summary(prev_summary: DataFrame, touched: DataFrame, pairs: DataFrame,
                    ratings: DataFrame, users: DataFrame, providers: DataFrame) -> DataFrame:
    """The previous summary with the rows of the ``touched`` provider ids
    recomputed from their ratings and pairs; the other rows are kept."""
    ids = touched.select(F.col("provider_id").alias("id"))
    fresh = summary_from_pairs(pairs.join(touched, "provider_id", "left_semi"),
                               ratings.join(touched, "provider_id", "left_semi"), users,
                               providers.join(ids, "id", "left_semi"))
    return prev_summary.join(touched, "provider_id", "left_anti").unionByName(fresh)


def start_rating_summary(requests_stream: DataFrame, ratings: DataFrame, users: DataFrame,
                         providers: DataFrame, state_dir: str, checkpoint_dir: str,
                         available_now: bool = True, buckets: int = 64) -> StreamingQuery:
    """Start the stream; each micro-batch commits a new (pairs, summary) version
    under ``state_dir``.  ``checkpoint_dir`` holds the stream's progress.  With
    more ``buckets`` a batch of few providers rewrites less; a state that exists
    keeps the number it was started with."""

    def on_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        state = BucketedVersion.open(spark, state_dir, before=batch_id, key="provider_id", buckets=buckets)
        applied = materialize(_applied(df, users, providers), "rating-batch")
        folder = new_version_folder(state_dir, batch_id)
        if not state.holds("summary"):
            state.write(rating_summary(providers, ratings), folder, "summary", label="stored")
        touched = applied.select("provider_id").distinct()
        changed = state.buckets_of(touched)
        if changed:
            pairs = fold_pairs(state.read(spark, "pairs", changed), applied)
            state.write(pairs, folder, "pairs")
            fresh = updated_summary(state.read(spark, "summary", changed), touched,
                                    state.read(spark, "pairs", changed), ratings, users, providers)
            state.write(fresh, folder, "summary")
        state.commit(spark, state_dir, batch_id, folder)

    writer = (requests_stream.writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_summary(spark: SparkSession, state_dir: str, ratings: DataFrame,
                    providers: DataFrame) -> DataFrame:
    """The latest committed summary (the stored ratings' summary before any batch)."""
    if latest_version(spark, state_dir) is None:
        return rating_summary(providers, ratings)
    state = BucketedVersion.open(spark, state_dir, key="provider_id")
    summary = state.read(spark, "summary")
    return rating_summary(providers, ratings).limit(0) if summary is None else summary
