"""Replay of the whole request log against the directory, resumable.

The log is cut into consecutive seq ranges (segments).  Inside a segment all
action kinds are applied together, strictly in ``seq`` order
(:mod:`dirkit.operators.judging`), so the result does not depend on the number
of segments.  After each segment the eight directory tables, the last ids given
out and the segment's outcomes are written as a new version and committed, so a
stopped replay resumes at the first uncommitted segment.

New rows take the next id after the largest one given out before, even if that
row is deleted by then.  Requests without a ``seq`` have no place in the order
and are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.functions import documents as J
from dirkit.functions.text import trim_ws
from dirkit.operators import changes as C
from dirkit.operators.judging import DECISIONS, DOCUMENTS, NUMBERED, judge
from dirkit.operators.ranking import positions
from dirkit.operators.sizing import left_join_spreading_nulls
from dirkit.operators.timelines import latest, part_of, running_before
from dirkit.sources.storage import ScratchFolders, materialize, write_table
from dirkit.sources.tables import STORED_TABLES, Directory
from dirkit.sources.versions import (commit_version, latest_version, new_version_folder,
                                       read_version_table)


def segment_log(requests: DataFrame, segments: int) -> DataFrame:
    """Distinct requests with ``segment`` (0-based): equal-count seq ranges."""
    unique = requests.where(F.col("seq").isNotNull()).dropDuplicates(["seq"])
    ranked = positions(unique, [F.col("seq").asc()], name="_pos")
    total = ranked.select(F.count(F.lit(1))).scalar()
    size = F.greatest(F.ceil(total / F.lit(float(segments))), F.lit(1))
    return ranked.withColumn("segment", F.floor((F.col("_pos") - 1) / size).cast("int")).drop("_pos")


def _done(judged: DataFrame, *actions: str) -> DataFrame:
    return judged.where(F.col("ok") & F.col("action").isin(*actions))


def _new_documents(db: Directory, judged: DataFrame, reqs: DataFrame) -> dict[str, DataFrame]:
    """Providers, locations and services that accepted documents bring."""
    made = _done(judged, *DOCUMENTS).select(
        "seq", F.col("new_providers").alias("_provider_id"), F.col("new_locations").alias("_location_id"),
        F.col("new_services").alias("_first_service"))
    docs = materialize(C.read_provider_docs(reqs).join(made, "seq"), "replay-documents")
    head = docs.where(F.col("position").isNull() | (F.col("position") == 1))
    emails = db.users.select(F.col("id").alias("user_id"), F.col("email").alias("_email")).dropDuplicates(["user_id"])
    own = head.where(F.col("action") == "register_provider").join(emails, "user_id", "left")
    return {"providers": C.registered_providers(own).unionByName(
                C.imported_providers(head.where(F.col("action") == "import_provider"))),
            "locations": C.document_locations(head),
            "services": C.document_services(docs, db.categories, F.col("_first_service") + F.col("position") - 1)}


def _inherited_locations(services: DataFrame, added: DataFrame) -> DataFrame:
    """(id, location_id) of services that owners added: the location of the
    provider's lowest-id service at that time, which may be an added one too.

    ``services`` holds every service that existed at some time with the seq at
    which it was ``made`` (-1 if stored) and ``removed`` (NULL if never).  A service
    comes first once all with lower ids are gone, until it is removed itself.
    """
    never = F.lit(2 ** 63 - 1).cast("long")
    offers = services.where(F.col("id").isNotNull()).join(added.select("provider_id").distinct(), "provider_id", "left_semi").select(
        "provider_id", F.col("id").alias("seq"), part_of("id").alias("part"), "made", "is_added", "location_id",
        F.coalesce("removed", never).alias("until"))
    since = F.greatest("made", "freed")
    firsts = (running_before(offers, ["provider_id"], {"freed": (F.max, F.col("until"))}).where(since < F.col("until"))
              .select("provider_id", since.alias("seq"), part_of(since).alias("part"),
                      F.struct(F.col("seq").alias("source"), (~F.col("is_added")).alias("found"), "location_id")
                      .alias("first")))
    asks = added.select("provider_id", "seq", part_of("seq").alias("part"), "id")
    links = running_before(asks.unionByName(firsts, allowMissingColumns=True), ["provider_id"],
                           {"_first": latest("first", F.col("first").isNotNull())}) \
        .where(F.col("id").isNotNull()).select("id", "_first.value.*")
    scratch = ScratchFolders(added.sparkSession)
    links = scratch.write(links, "replay-inherited")
    while not links.where(~F.col("found")).isEmpty():  # follow added services to the one they inherited from
        up = links.select(F.col("id").alias("source"), F.struct("source", "found", "location_id").alias("_up"))
        links = scratch.write(
            links.where("found").unionByName(links.where(~F.col("found")).join(up, "source").select("id", "_up.*")),
            "replay-inherited")
    result = materialize(links.select("id", "location_id"), "replay-locations")
    scratch.remove_all()
    return result


def _services_after(db: Directory, judged: DataFrame, reqs: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The services left, and the ids of locations that went with their last provider.

    A location goes when the removal of its last service was the deletion of a
    provider; deleting a service alone leaves its location."""
    v = J.parse_body("body")
    cats = db.categories.select(F.col("id").alias("category_id"), F.col("image_url").alias("_image")) \
        .dropDuplicates(["category_id"])
    added = _done(judged, "add_service").select("seq", F.col("new_services").alias("id"),
                                                F.col("target").alias("provider_id"))
    bodies = (reqs.where(F.col("action") == "add_service").select("seq", "body").join(added, "seq")
              .withColumn("category_id", J.json_long(v, "category_id")).join(cats, "category_id", "left")
              .select("id", "provider_id", "category_id", *C.service_values(v, F.col("_image")), "seq"))
    brought = _done(judged, *DOCUMENTS).select(F.col("new_providers").alias("provider_id"), F.col("seq").alias("made"))
    every = (db.services.withColumns({"made": F.lit(-1).cast("long"), "is_added": F.lit(False)})
             .unionByName(listed.join(brought, "provider_id").withColumn("is_added", F.lit(False)))
             .unionByName(bodies.withColumnRenamed("seq", "made").withColumns(
                 {"is_added": F.lit(True), "location_id": F.lit(None).cast("long")})))
    removed = _done(judged, "delete_service").select(F.col("service_id").alias("id"), F.col("seq").alias("_taken"))
    closed = _done(judged, "delete_provider").select(F.col("target").alias("provider_id"), F.col("seq").alias("_closed"))
    every = materialize(left_join_spreading_nulls(every.join(removed, "id", "left"), closed, "provider_id",
                                                  spread_by="id")
                        .withColumn("removed", F.coalesce("_taken", "_closed")), "replay-services")
    places = _inherited_locations(every, added)
    every = every.join(places.withColumnRenamed("location_id", "_place"), "id", "left").withColumn(
        "location_id", F.coalesce("_place", "location_id"))
    gone = (every.where(F.col("location_id").isNotNull()).groupBy("location_id")
            .agg(F.count_if(F.col("removed").isNull()).alias("_left"),
                 F.max(F.struct("removed", F.col("_taken").isNull().alias("_closed"))).alias("_last"))
            .where((F.col("_left") == 0) & F.col("_last._closed")).select(F.col("location_id").alias("id")))
    return every.where(F.col("removed").isNull()).select(*db.services.columns), gone


def _providers_after(db: Directory, judged: DataFrame, reqs: DataFrame, every: DataFrame) -> DataFrame:
    """Providers left, with their last owner, verification and profile."""
    sealed = F.when(F.col("action") == "approve_claim", True).when(F.col("action") == "verify", True).otherwise(False)
    approved = F.col("action") == "approve_claim"
    last = _done(judged, "approve_claim", "verify", "unverify").groupBy(F.col("target").alias("id")).agg(
        F.max_by("subject", F.when(approved, F.col("seq"))).alias("_owner"), F.max_by(sealed, "seq").alias("_sealed"))
    v = J.parse_body("body")
    edits = (_done(judged, "update_profile").groupBy(F.col("target").alias("id")).agg(F.max("seq").alias("seq"))
             .join(reqs.select("seq", "body"), "seq")
             .select("id", F.struct(*[trim_ws(J.json_string(v, f)).alias(f) for f in C.PROFILE_FIELDS]).alias("_new")))
    closed = _done(judged, "delete_provider").select(F.col("target").alias("id"))

    def value(c: str) -> Column:
        if c in C.PROFILE_FIELDS:
            return F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
        return F.coalesce({"user_id": "_owner", "verified": "_sealed"}.get(c, c), c).alias(c)

    return (every.join(closed, "id", "left_anti").join(last, "id", "left").join(edits, "id", "left")
            .select(*[value(c) for c in db.providers.columns]))


def _claims_after(db: Directory, judged: DataFrame) -> DataFrame:
    """Claims with those added, decided, and closed by the approval of another
    claim on their provider."""
    added = _done(judged, "claim").select(
        F.col("new_claim_requests").alias("id"), "user_id", "provider_id", F.lit("pending").alias("status"),
        F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"), F.col("seq").alias("_since"))
    decided = _done(judged, *DECISIONS).select(F.col("claim_id").alias("id"), F.col("outcome").alias("_decision"),
                                               F.col("ts").alias("_decided_at"))
    claims = db.claim_requests.withColumn("_since", F.lit(-1).cast("long")).unionByName(added).join(decided, "id", "left")
    is_open = (F.col("status") == "pending") & F.col("_decision").isNull()
    # Order runs backwards here, so that "before" finds the next approval after a claim was made.
    back = {"seq": -F.col("_since"), "part": -part_of("_since")}
    approvals = _done(judged, "approve_claim").select(
        F.col("target").alias("provider_id"), F.col("seq").alias("_since"), F.col("ts").alias("_closed_at")).withColumns(back)
    waiting = claims.where(is_open).join(approvals.select("provider_id").distinct(), "provider_id", "left_semi") \
        .select("provider_id", "id", "_since").distinct().withColumns(back)
    swept = running_before(waiting.unionByName(approvals, allowMissingColumns=True), ["provider_id"],
                           {"_next": latest("_closed_at", F.col("_closed_at").isNotNull())}) \
        .where(F.col("id").isNotNull() & F.col("_next").isNotNull()).select("id", F.col("_next.value").alias("_swept_at"))
    return claims.join(swept, "id", "left").select(
        "id", "user_id", "provider_id",
        F.coalesce("_decision", F.when(F.col("_swept_at").isNotNull(), "rejected"), "status").alias("status"),
        "created_at", F.coalesce("_decided_at", "_swept_at", "updated_at").alias("updated_at"))


def _sessions_after(db: Directory, reqs: DataFrame) -> DataFrame:
    sessions = C.session_retention(db.auth_sessions, reqs)
    kept = db.auth_sessions.join(sessions.select("token_hash"), "token_hash", "left_semi")
    added = sessions.join(db.auth_sessions.select("token_hash"), "token_hash", "left_anti")
    last = db.auth_sessions.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    added = positions(added, [F.col("created_at").asc(), F.col("token_hash").asc()], name="_r").select(
        (last + F.col("_r")).cast("long").alias("id"), "user_id", "token_hash", "expires_at", "created_at")
    return kept.unionByName(added)


def largest_ids(db: Directory) -> dict[str, int]:
    """The largest id of each table that gets new rows in ``seq`` order."""
    return {t: getattr(db, t).select(F.coalesce(F.max("id"), F.lit(0))).first()[0] for t in NUMBERED}


def apply_segment(db: Directory, reqs: DataFrame, last_ids: dict[str, int]) -> tuple[Directory, DataFrame, dict[str, int]]:
    """Apply one segment's requests in ``seq`` order; returns the new directory,
    (seq, action, outcome) rows and the last ids given out."""
    signups = C.merge_signups(db.users, reqs)
    accounts = materialize(signups.outcomes, "replay-signups")
    users = materialize(signups.tables["users"], "replay-users")
    judged = judge(db, reqs, accounts.where(F.col("user_id").isNotNull()).select(
        "user_id", F.col("seq").alias("since")), last_ids)
    db = db.with_tables(users=users)
    new = _new_documents(db, judged, reqs)
    every = materialize(db.providers.unionByName(new["providers"]), "replay-providers")
    services, gone = _services_after(db, judged, reqs, new["services"])
    rates = reqs.join(_done(judged, "rate").select("seq"), "seq", "left_semi")
    after = db.with_tables(
        auth_sessions=_sessions_after(db, reqs), providers=_providers_after(db, judged, reqs, every),
        services=services, locations=db.locations.unionByName(new["locations"]).join(gone, "id", "left_anti"),
        ratings=C.apply_rating_submissions(db.ratings, users, every, rates).tables["ratings"],
        claim_requests=_claims_after(db, judged))
    outcomes = (judged.select("seq", "action", "outcome")
                .unionByName(accounts.select("seq", F.lit("signup").alias("action"), "outcome"))
                .unionByName(C.batch(reqs, "login", "logout").select("seq", "action", F.lit("applied").alias("outcome"))))
    sizes = {"services": F.col("n_services"), "providers": F.lit(1), "locations": F.lit(1), "claim_requests": F.lit(1)}
    ends = judged.agg(*[F.max(F.col(f"new_{t}") + sizes[t] - 1).alias(t) for t in NUMBERED]).first()
    return after, outcomes, {t: max(last_ids[t], ends[t] or 0) for t in NUMBERED}


def replay_change_log(spark: SparkSession, db: Directory, state_dir: str, segments: int = 3) -> DataFrame:
    """Apply the whole log, committing one version per segment under
    ``state_dir``; resumes after the last committed segment.  Returns every
    request's (seq, action, outcome, segment)."""
    log = materialize(segment_log(db.directory_requests, segments), "replay-log")
    n_segments = log.select(F.max("segment")).collect()[0][0]
    n_segments = -1 if n_segments is None else n_segments
    last_ids = largest_ids(db)
    for seg in range(n_segments + 1):
        done = latest_version(spark, state_dir, before=seg + 1)
        if done is not None:
            reached = read_version_table(spark, done, "progress").first().asDict()
            if reached.pop("segment") >= seg:
                continue
            last_ids = reached
            db = db.with_tables(**{t: read_version_table(spark, done, t) for t in STORED_TABLES})
        reqs = log.where(F.col("segment") == seg).drop("segment")
        db, outcomes, last_ids = apply_segment(db, reqs, last_ids)
        folder = new_version_folder(state_dir, seg)
        for t in STORED_TABLES:
            write_table(getattr(db, t), folder, t)
        write_table(outcomes.withColumn("segment", F.lit(seg)), folder, "outcomes")
        write_table(spark.range(1).select(F.lit(seg).alias("segment"),
                                          *[F.lit(n).cast("long").alias(t) for t, n in last_ids.items()]),
                    folder, "progress")
        commit_version(spark, state_dir, seg, folder)
    return _all_outcomes(spark, state_dir, n_segments)


def _all_outcomes(spark: SparkSession, state_dir: str, last: int) -> DataFrame:
    parts = []
    for seg in range(last + 1):
        folder = latest_version(spark, state_dir, before=seg + 1)
        parts.append(read_version_table(spark, folder, "outcomes").where(F.col("segment") == seg))
    if not parts:
        return spark.createDataFrame([], "seq long, action string, outcome string, segment int")
    return reduce(DataFrame.unionByName, parts)
