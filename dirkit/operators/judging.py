"""Outcomes of a change log applied strictly in ``seq`` order, all kinds together.

Whether a request succeeds depends on earlier ones: who owns a provider by then, whether it still exists, which claims
are open.  Instead of walking the log, :func:`judge` starts from a guess (every request succeeds that nothing fixed
forbids), derives from it what was known before each request, judges all requests anew, and repeats until no
outcome changes.  An outcome depends on earlier requests only, so each round settles at least the earliest wrong one,
and the result that no round changes is that of the walk.  Few rounds are needed, as a wrong guess must feed another.

Running totals (:mod:`dirkit.operators.timelines`) keep a provider that a large part of the log names in many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirkit.functions import documents as J
from dirkit.operators import changes as C
from dirkit.operators.sizing import left_join_spreading_nulls
from dirkit.operators.timelines import latest, part_of, running_before
from dirkit.sources.storage import ScratchFolders, materialize
from dirkit.sources.tables import Directory

DECISIONS = ("approve_claim", "reject_claim")
DOCUMENTS = ("register_provider", "import_provider")
JUDGED = ("rate", "claim", "verify", "unverify", "update_profile", "add_service", "delete_service",
          "delete_provider", *DECISIONS, *DOCUMENTS)
SUCCESS = ("applied", "added", "approved", "rejected", "deleted", "created", "imported")
#: Tables whose new ids follow the largest id given out before them.
NUMBERED = ("providers", "locations", "services", "claim_requests")


def _stored() -> Column:
    """The place of stored rows in the order: before every request."""
    return F.lit(-1).cast("long")


def _is(*actions: str) -> Column:
    return F.col("action").isin(*actions)


def fixed_facts(db: Directory, log: DataFrame, signups: DataFrame) -> DataFrame:
    """Requests with what no other request changes: ``early`` and ``late`` refusals (checked before and after the
    directory's state), how many services and locations they bring, and the stored claim or service they name.

    ``signups`` holds the (user_id, since) of accounts made by the log; ``db`` is the directory before it.
    """
    log = log.where(_is(*JUDGED))
    people = (db.users.select(F.col("id").alias("user_id"), "is_admin", _stored().alias("since"))
              .unionByName(signups.select("user_id", F.lit(False).alias("is_admin"), "since"))
              .where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.max("is_admin").alias("_admin"), F.min("since").alias("_since")))
    bodies = reduce(DataFrame.unionByName, [
        log.where(_is(a)).select("seq", (F.size(J.body_invalid_fields(a, F.col("body"))) > 0).alias("_bad"),
                                 (J.json_long(J.parse_body("body"), "category_id") if a == "add_service"
                                  else F.lit(None).cast("long")).alias("_category"))
        for a in ("update_profile", "add_service", *DOCUMENTS)])
    categories = db.categories.select(F.col("id").alias("_category"), F.lit(True).alias("_known")).distinct()
    docs = C.read_provider_docs(log)
    unknown = C.check_references(docs, db.categories).select("seq", F.lit(True).alias("_unknown"))
    listed = docs.groupBy("seq").agg(
        F.count("position").alias("_listed"), F.max(C.names_a_place()).alias("_placed"))
    claims = db.claim_requests.groupBy(F.col("id").alias("claim_id")).agg(
        F.min(F.struct("user_id", "provider_id", "status")).alias("stored_claim"))
    services = db.services.groupBy(F.col("id").alias("service_id")).agg(F.min("provider_id").alias("stored_home"))
    rows = log.join(bodies.join(categories, "_category", "left"), "seq", "left")
    rows = rows.join(unknown, "seq", "left").join(listed, "seq", "left")
    for table, key in ((people, "user_id"), (claims, "claim_id"), (services, "service_id")):
        rows = left_join_spreading_nulls(rows, table, key, spread_by="seq")
    stranger = ~F.coalesce(F.col("_since") < F.col("seq"), F.lit(False))
    early = (F.when(_is(*DECISIONS, "verify", "unverify") & ~F.coalesce("_admin", F.lit(False)), "forbidden")
             .when(_is("rate") & stranger, "unknown_user")
             .when(_is("register_provider") & stranger | _is("claim") & F.col("user_id").isNull(), "no_user")
             .when(F.col("_bad"), "invalid"))
    score, comment = F.col("score"), F.coalesce(F.char_length("comment"), F.lit(0))
    late = (F.when(_is("rate") & (score.isNull() | (score < 1) | (score > 5)), "invalid_score")
            .when(_is("rate") & (comment > 1000), "comment_too_long")
            .when(_is(*DOCUMENTS) & F.col("_unknown") | _is("add_service") & F.col("_known").isNull(),
                  "unknown_category"))
    return rows.select(
        "seq", part_of("seq").alias("part"), "ts", "action", "user_id", "provider_id", "service_id", "claim_id", "stored_claim", "stored_home",
        early.alias("early"), late.alias("late"),
        F.when(_is("add_service"), 1).otherwise(F.coalesce("_listed", F.lit(0))).cast("long").alias("n_services"),
        F.when(_is("register_provider") | _is("import_provider") & F.col("_placed"), 1).otherwise(0)
        .cast("long").alias("n_locations"))


def _stored_state(db: Directory, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored providers as facts before the log, and stored claims summed up per user and provider."""
    rated = db.ratings.select(F.col("provider_id").alias("id")).distinct().withColumn("rated", F.lit(1))
    offered = db.services.where(F.col("provider_id").isNotNull()).groupBy(F.col("provider_id").alias("id")).agg(
        F.count(F.lit(1)).alias("offers"))
    providers = (db.providers.where(F.col("id").isNotNull()).groupBy("id")
                 .agg(F.min(F.struct("user_id", "verified")).alias("p"))
                 .join(rated, "id", "left").join(offered, "id", "left")
                 .select(F.col("id").alias("target"), "p.user_id", "p.verified", "rated",
                         F.coalesce("offers", F.lit(0)).alias("offers")))
    claimed = rows.where(_is("claim")).select("user_id", "provider_id").distinct()
    pairs = (db.claim_requests.distinct().join(claimed, ["user_id", "provider_id"], "left_semi").groupBy("user_id", "provider_id")
             .agg(F.count_if(F.col("status") == "pending").alias("open"),
                  F.max(F.when(F.col("status") == "approved", 1)).alias("won")))
    return providers, pairs


def number_new_rows(rows: DataFrame, last_ids: dict[str, int]) -> DataFrame:
    """Ids that successful requests give to new rows: the next ones after all earlier successes."""
    ok = F.col("ok")
    made = {"providers": ok & _is(*DOCUMENTS), "claim_requests": ok & _is("claim"),
            "services": ok & _is("add_service", *DOCUMENTS), "locations": ok & (F.col("n_locations") > 0)}
    count = {t: F.when(cond, F.col(f"n_{t}") if t in ("services", "locations") else F.lit(1)).otherwise(0)
             for t, cond in made.items()}
    numbered = running_before(rows, [], {f"before_{t}": (F.sum, c) for t, c in count.items()})
    return numbered.select(*rows.columns, *[
        F.when(made[t], F.col(f"before_{t}") + last_ids[t] + 1).cast("long").alias(f"new_{t}") for t in NUMBERED])


def _judge_once(rows: DataFrame, stored: DataFrame, pairs: DataFrame) -> DataFrame:
    """Judge every request by the state that the successes in ``rows`` (``ok``) leave before it."""
    ok = F.col("ok")
    # Claims and services that the log itself added, looked up by their new ids.
    claims = rows.where(F.col("new_claim_requests").isNotNull()).select(
        F.col("new_claim_requests").alias("claim_id"),
        F.struct("user_id", "provider_id", F.lit("pending").alias("status")).alias("_added"), F.col("seq").alias("_since"))
    services = rows.where(F.col("new_services").isNotNull() & (F.col("n_services") > 0)).select(
        F.explode(F.sequence("new_services", F.col("new_services") + F.col("n_services") - 1)).alias("service_id"),
        F.coalesce("new_providers", "target").alias("_home"), F.col("seq").alias("_made"))
    rejected = rows.where(ok & _is("reject_claim")).groupBy("claim_id").agg(F.min("seq").alias("_rejected"))
    removed = rows.where(ok & _is("delete_service")).groupBy("service_id").agg(F.min("seq").alias("_removed"))
    now = rows.drop("claim", "home")
    for table, key in ((claims, "claim_id"), (rejected, "claim_id"), (services, "service_id"), (removed, "service_id")):
        now = left_join_spreading_nulls(now, table, key, spread_by="seq")
    now = (now.withColumn("claim", F.coalesce("stored_claim", F.when(F.col("_since") < F.col("seq"), F.col("_added"))))
           .withColumn("home", F.coalesce("stored_home", F.when(F.col("_made") < F.col("seq"), F.col("_home"))))
           .withColumn("_since", F.coalesce("_since", _stored())))

    # What the person concerned owned before: the claimant of a decision, else the one who asks.
    subject = F.when(_is(*DECISIONS), F.col("claim.user_id")).otherwise(F.col("user_id"))
    gained = rows.where(ok & _is("approve_claim", "register_provider")).select(
        "seq", "part", F.col("subject").alias("person"), F.coalesce("new_providers", "target").alias("_gets"))
    lost = rows.where(ok & _is("approve_claim", "delete_provider") & F.col("owner").isNotNull()
                      & ~F.col("owner").eqNullSafe(F.when(_is("approve_claim"), F.col("subject")))).select(
        "seq", "part", F.col("owner").alias("person"), F.lit(None).cast("long").alias("_gets"))
    owners = stored.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("person")).agg(
        F.min("target").alias("_gets")).select(_stored().alias("seq"), _stored().alias("part"), "person", "_gets")
    facts = gained.unionByName(lost).unionByName(owners).withColumn("_fact", F.lit(True))
    asked = now.withColumn("subject", subject).withColumn("person", F.coalesce("subject", -F.col("seq") - 2))
    known = running_before(asked.unionByName(facts, allowMissingColumns=True), ["person"],
                           {"_owns": latest("_gets", F.col("_fact"))})
    now = known.where(F.col("_fact").isNull()).withColumn("own", F.col("_owns.value")).drop("_fact", "_gets", "_owns")

    # What the provider concerned was before.
    target = (F.when(_is(*DECISIONS), F.col("claim.provider_id"))
              .when(_is("add_service", "delete_service", "update_profile"), F.col("own"))
              .when(~_is(*DOCUMENTS), F.col("provider_id")))
    place = F.coalesce("new_providers", "target")
    facts = rows.where(ok & place.isNotNull() & ~_is("claim", "reject_claim", "update_profile")).select(
        "seq", "part", place.alias("thing"),
        F.when(_is(*DOCUMENTS), True).when(_is("delete_provider"), False).alias("_lives"),
        F.when(_is("approve_claim", "register_provider"), F.col("subject")).alias("_owner"),
        _is("approve_claim", *DOCUMENTS).alias("_handed"),
        F.when(~_is("rate", "add_service", "delete_service", "delete_provider"), _is("verify", "approve_claim"))
        .alias("_verified"),
        F.when(_is("approve_claim"), F.col("seq")).alias("_approved"), F.when(_is("rate"), 1).alias("_rated"),
        F.when(_is("delete_service"), -1).otherwise(F.when(_is("add_service", *DOCUMENTS), F.col("n_services"))
                                                    .otherwise(0)).cast("long").alias("_offers"))
    before = stored.select(
        _stored().alias("seq"), _stored().alias("part"), F.col("target").alias("thing"), F.lit(True).alias("_lives"),
        F.col("user_id").alias("_owner"), F.lit(True).alias("_handed"), F.col("verified").alias("_verified"),
        F.lit(None).cast("long").alias("_approved"), F.col("rated").alias("_rated"), F.col("offers").alias("_offers"))
    facts = facts.unionByName(before).withColumn("_fact", F.lit(True))
    asked = now.withColumn("target", target).withColumn("thing", F.coalesce("target", -F.col("seq") - 2)).drop("owner")
    known = running_before(asked.unionByName(facts, allowMissingColumns=True), ["thing"], {
        "_alive": latest("_lives", F.col("_lives").isNotNull()), "_holder": latest("_owner", F.col("_handed")),
        "_seal": latest("_verified", F.col("_verified").isNotNull()), "last_approved": (F.max, F.col("_approved")),
        "_reviews": (F.max, F.col("_rated")), "_stock": (F.sum, F.coalesce("_offers", F.lit(0)))})
    now = known.where(F.col("_fact").isNull()).select(
        *asked.columns, F.coalesce("_alive.value", F.lit(False)).alias("alive"), F.col("_holder.value").alias("owner"),
        F.coalesce("_seal.value", F.lit(False)).alias("verified"), "last_approved", "_reviews", "_stock")

    # Open claims of the same user on the same provider.
    facts = (rows.where(ok & _is("claim", *DECISIONS)).select(
        "seq", "part", F.col("subject").alias("_who"), F.col("target").alias("_what"),
        F.when(_is("claim"), 1).when(_is("reject_claim"), -1).otherwise(0).alias("_open"),
        F.when(_is("claim"), F.col("seq")).alias("_asked"), F.when(_is("reject_claim"), F.col("seq")).alias("_refused"),
        F.when(_is("approve_claim"), 1).alias("_won")).unionByName(pairs.select(
            _stored().alias("seq"), _stored().alias("part"), F.col("user_id").alias("_who"),
            F.col("provider_id").alias("_what"), F.col("open").cast("int").alias("_open"),
            F.lit(None).cast("long").alias("_asked"), F.lit(None).cast("long").alias("_refused"),
            F.col("won").alias("_won"))))
    asks = now.where(_is("claim") & F.col("user_id").isNotNull() & F.col("provider_id").isNotNull()).select(
        "seq", "part", F.col("user_id").alias("_who"), F.col("provider_id").alias("_what"), F.lit(True).alias("_ask"))
    known = running_before(asks.unionByName(facts, allowMissingColumns=True)
                           .where(F.col("_who").isNotNull() & F.col("_what").isNotNull()), ["_who", "_what"], {
        "_pending": (F.sum, F.coalesce("_open", F.lit(0))), "_last_asked": (F.max, F.col("_asked")),
        "_last_refused": (F.max, F.col("_refused")), "_has_won": (F.max, F.col("_won"))})
    now = now.join(known.where("_ask").select("seq", "_pending", "_last_asked", "_last_refused", "_has_won"), "seq", "left")
    return now.withColumn("outcome", _outcome())


def _outcome() -> Column:
    """The first reason that holds against a request, or its success."""
    own, target, owner, alive = (F.col(c) for c in ("own", "target", "owner", "alive"))
    swept = F.col("last_approved")
    # An approval closes all other claims on the provider, so only a later claim can be open.
    active = F.col("_has_won").isNotNull() | F.when(swept.isNull(), F.col("_pending") > 0).otherwise(
        (F.col("_last_asked") > swept) & (F.coalesce("_last_refused", _stored()) < F.col("_last_asked")))
    closed = ((F.col("claim.status") != "pending") | (F.col("_rejected") < F.col("seq"))
              | (swept > F.col("_since")))
    mine = alive & own.isNotNull()
    rules = {
        "rate": [(~alive, "unknown_provider"), (F.col("late").isNotNull(), F.col("late"))],
        "claim": [(~alive, "unknown_provider"), (F.col("verified"), "already_verified"),
                  (owner == F.col("user_id"), "own_provider"), (own != target, "owns_other"), (active, "active_claim")],
        "approve_claim": [(F.col("claim").isNull(), "unknown_claim"), (closed, "not_pending"),
                          (~alive, "unknown_provider"), (own != target, "owns_other")],
        "reject_claim": [(F.col("claim").isNull(), "unknown_claim"), (closed, "not_pending")],
        "verify": [(~alive, "unknown_provider")],
        "unverify": [(~alive, "unknown_provider")],
        "update_profile": [(~mine, "not_owner")],
        "add_service": [(~mine, "not_owner"), (F.col("late").isNotNull(), F.col("late")),
                        (F.col("_stock") <= 0, "no_location")],
        "delete_service": [(~mine | ~F.col("home").eqNullSafe(own) | (F.col("_removed") < F.col("seq")), "not_found")],
        "delete_provider": [(~alive, "unknown_provider"), (~owner.eqNullSafe(F.col("user_id")) | owner.isNull(), "forbidden"),
                            (F.col("_reviews").isNotNull(), "has_ratings")],
        "register_provider": [(own.isNotNull(), "has_provider"), (F.col("late").isNotNull(), F.col("late"))],
        "import_provider": [(F.col("late").isNotNull(), F.col("late"))]}
    success = {"claim": "added", "approve_claim": "approved", "reject_claim": "rejected", "add_service": "added",
               "delete_service": "deleted", "delete_provider": "deleted", "register_provider": "created",
               "import_provider": "imported"}
    result = F.when(F.col("early").isNotNull(), F.col("early"))
    for action, checks in rules.items():
        verdict = C.first_reason(*checks, ok=success.get(action, "applied"))
        result = result.when(F.col("action") == action, verdict)
    return result


def judge(db: Directory, log: DataFrame, signups: DataFrame, last_ids: dict[str, int]) -> DataFrame:
    """Every request of the judged kinds with its ``outcome``, whether it succeeded (``ok``), the person and provider
    it concerned (``subject``, ``target``), the provider's ``owner`` before it, and the first id it gave to new rows of
    each table (``new_...``)."""
    scratch = ScratchFolders(db.spark)
    fixed = scratch.write(fixed_facts(db, log, signups), "replay-requests")
    stored, pairs = (scratch.write(df, "replay-stored") for df in _stored_state(db, fixed))
    kept = ["outcome", "ok", "subject", "target", "owner", "claim", "_since"]
    # Added services start as refused: as successes, each would vouch for the next one's location.
    guess = F.col("early").isNull() & ~_is("add_service")
    rows = fixed.select("*", F.lit(None).cast("string").alias("outcome"), guess.alias("ok"),
                        F.when(~_is(*DECISIONS), F.col("user_id")).alias("subject"), F.col("provider_id").alias("target"),
                        F.lit(None).cast("long").alias("owner"), F.col("stored_claim").alias("claim"),
                        _stored().alias("_since"))
    while True:
        numbered = scratch.write(number_new_rows(rows, last_ids), "replay-numbered")
        before = F.xxhash64("outcome", "subject", "target", "owner")
        judged = _judge_once(numbered.withColumn("_mark", before).drop("_since"), stored, pairs)
        judged = judged.withColumn("ok", F.col("outcome").isin(*SUCCESS))
        rows = scratch.write(judged.select(*fixed.columns, *kept, (F.col("_mark") != before).alias("_moved")),
                             "replay-judged")
        settled = rows.where("_moved").isEmpty()
        rows = rows.drop("_moved")
        if settled:
            result = materialize(number_new_rows(rows, last_ids), "replay-outcomes")
            scratch.remove_all()
            return result
