"""Batch merges of the request log into the directory.

Each merge takes the stored tables and a batch of requests (one per distinct
``seq``; redelivered copies are dropped), applies them as if one after another
in ``seq`` order, and returns an outcome per request plus the changed tables.
Time comes from each request's ``ts``, never from the clock.

Sequential effects are rebuilt from set operations: "the first request per key
wins" is a group minimum, "the last one wins" is ``max_by``, and the only
genuinely order-dependent rules (signups reserving names, approvals handing a
provider to a user) use the greedy rounds of :mod:`dirkit.operators.matching`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dirkit.functions import documents as J
from dirkit.functions.text import trim_ws
from dirkit.operators.matching import greedy_accept
from dirkit.operators.ranking import positions
from dirkit.operators.sizing import left_join_spreading_nulls


@dataclass
class Merge:
    """Outcome rows of a batch and the tables it changed (name -> new table)."""
    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    extra: dict[str, DataFrame] = field(default_factory=dict)


def batch(requests: DataFrame, *actions: str) -> DataFrame:
    """Requests of the given actions, one per distinct seq.  Rows sharing a seq
    are exact redeliveries, so a plain ``distinct`` (a hash aggregate on the
    whole row, with a map-side step) removes them."""
    return requests.where(F.col("action").isin(*actions)).distinct()


def _max_id(df: DataFrame) -> Column:
    return df.select(F.coalesce(F.max("id"), F.lit(0))).scalar()


def first_reason(*rules: tuple[Column, str], ok: str) -> Column:
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(ok))


def _is_stored(df: DataFrame, key: str, table: DataFrame, flag: str) -> DataFrame:
    ids = table.select(F.col("id").alias(key)).distinct().withColumn(flag, F.lit(True))
    return df.join(ids, key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


# --- ratings ------------------------------------------------------------------

def apply_rating_submissions(ratings: DataFrame, users: DataFrame, providers: DataFrame,
                             requests: DataFrame) -> Merge:
    """One rating per (user, provider): the pair's last applied submission sets
    score and comment (a NULL comment overwrites) on the pair's lowest-id stored
    rating, keeping its id and created_at; a new pair gets one new row created
    at its first submission."""
    reqs = batch(requests, "rate")
    reqs = _is_stored(reqs, "user_id", users, "_u")
    reqs = _is_stored(reqs, "provider_id", providers, "_p")
    outcome = first_reason(
        (~F.col("_u"), "unknown_user"), (~F.col("_p"), "unknown_provider"),
        (F.col("score").isNull() | (F.col("score") < 1) | (F.col("score") > 5), "invalid_score"),
        (F.coalesce(F.char_length("comment"), F.lit(0)) > 1000, "comment_too_long"),
        ok="applied")
    judged = reqs.withColumn("outcome", outcome)
    applied = judged.where(F.col("outcome") == "applied")
    per_pair = applied.groupBy("user_id", "provider_id").agg(
        F.max_by(F.struct("score", "comment"), "seq").alias("last"),
        F.min("seq").alias("first_seq"), F.min_by("ts", "seq").alias("first_ts"))
    targets = ratings.groupBy("user_id", "provider_id").agg(F.min("id").alias("target_id"))
    merged = per_pair.join(targets, ["user_id", "provider_id"], "left")
    upd = merged.where(F.col("target_id").isNotNull()).select(
        F.col("target_id").alias("id"), F.col("last").alias("_new"))
    updated = (ratings.join(upd, "id", "left")
               .select("id", "user_id", "provider_id",
                       F.when(F.col("_new").isNotNull(), F.col("_new.score")).otherwise(F.col("score"))
                       .cast("int").alias("score"),
                       F.when(F.col("_new").isNotNull(), F.col("_new.comment"))
                       .otherwise(F.col("comment")).alias("comment"), "created_at"))
    fresh = positions(merged.where(F.col("target_id").isNull()), [F.col("first_seq").asc()], name="_r")
    new_rows = fresh.select((_max_id(ratings) + F.col("_r")).cast("long").alias("id"), "user_id",
                            "provider_id", F.col("last.score").cast("int").alias("score"),
                            F.col("last.comment").alias("comment"),
                            F.col("first_ts").alias("created_at"))
    return Merge(judged.select("seq", "outcome"), {"ratings": updated.unionByName(new_rows)})


# --- claims -------------------------------------------------------------------

def _owned(providers: DataFrame) -> DataFrame:
    """Per owning user: the smallest and largest provider id they own."""
    return (providers.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min("id").alias("own_min"), F.max("id").alias("own_max")))


def submit_claims(claims: DataFrame, providers: DataFrame, requests: DataFrame) -> Merge:
    """Ownership claims: rejected for no user, unknown or verified provider,
    own provider, owning another, or an active (pending or approved) claim on
    the pair, stored or added earlier in the batch; otherwise added pending."""
    reqs = batch(requests, "claim").select("seq", "ts", "user_id", "provider_id")
    provs = providers.select(F.col("id").alias("provider_id"), F.lit(True).alias("_p"),
                             F.col("verified").alias("_verified"), F.col("user_id").alias("_owner"))
    active = (claims.where(F.col("status").isin("pending", "approved"))
              .select("user_id", "provider_id").distinct().withColumn("_active", F.lit(True)))
    j = left_join_spreading_nulls(reqs, provs, "provider_id", spread_by="seq")
    j = (left_join_spreading_nulls(j, _owned(providers), "user_id", spread_by="seq")
         .join(active, ["user_id", "provider_id"], "left"))
    owns_other = (F.col("own_min").isNotNull()
                  & ((F.col("own_min") != F.col("provider_id")) | (F.col("own_max") != F.col("provider_id"))))
    static = first_reason(
        (F.col("user_id").isNull(), "no_user"), (F.col("_p").isNull(), "unknown_provider"),
        (F.col("_verified"), "already_verified"), (F.col("_owner") == F.col("user_id"), "own_provider"),
        (owns_other, "owns_other"), (F.col("_active").isNotNull(), "active_claim"), ok="ok")
    j = j.withColumn("_static", static)
    first = (j.where(F.col("_static") == "ok").groupBy("user_id", "provider_id")
             .agg(F.min("seq").alias("seq")).withColumn("_added", F.lit(True)))
    j = j.join(first, ["user_id", "provider_id", "seq"], "left")
    added = positions(j.where(F.col("_added").isNotNull()), [F.col("seq").asc()], name="_r") \
        .withColumn("claim_id", (_max_id(claims) + F.col("_r")).cast("long"))
    out = j.join(added.select("seq", "claim_id"), "seq", "left").select(
        "seq", F.when(F.col("_static") != "ok", F.col("_static"))
        .when(F.col("claim_id").isNull(), F.lit("active_claim")).otherwise(F.lit("added")).alias("outcome"),
        "claim_id")
    new_claims = added.select(F.col("claim_id").alias("id"), "user_id", "provider_id",
                              F.lit("pending").alias("status"), F.col("ts").alias("created_at"),
                              F.col("ts").alias("updated_at"))
    return Merge(out, {"claim_requests": claims.unionByName(new_claims)})


def decide_claims(claims: DataFrame, providers: DataFrame, users: DataFrame,
                  requests: DataFrame) -> Merge:
    """Admin approvals and rejections of pending claims, equal to applying them
    one by one.

    A claim is decided by its first successful request.  Whether an approval
    succeeds depends only on (a) its claim having no earlier rejection request,
    (b) its provider not being handed out earlier in the batch and (c) its user
    not owning another provider (stored, or approved earlier in the batch).  (b)
    and (c) make the successful approvals a greedy matching of users to
    providers in seq order, computed by :func:`greedy_accept`; every other
    outcome follows from joins against that matching.
    """
    reqs = batch(requests, "approve_claim", "reject_claim").select(
        "seq", "ts", "action", F.col("user_id").alias("admin_id"), "claim_id")
    admins = users.where(F.col("is_admin")).select(F.col("id").alias("admin_id"),
                                                   F.lit(True).alias("_admin"))
    cl = claims.select(F.col("id").alias("claim_id"), "user_id", "provider_id",
                       F.col("status").alias("_status"))
    stored_p = providers.select(F.col("id").alias("provider_id"), F.lit(True).alias("_p"))
    r = reqs
    for right, key in ((admins, "admin_id"), (cl, "claim_id"), (stored_p, "provider_id"),
                       (_owned(providers), "user_id")):
        r = left_join_spreading_nulls(r, right, key, spread_by="seq")
    valid = r.where(F.col("_admin").isNotNull() & F.col("_status").isNotNull())
    first_reject = (valid.where(F.col("action") == "reject_claim").groupBy("claim_id")
                    .agg(F.min("seq").alias("_first_reject")))
    valid = valid.join(first_reject, "claim_id", "left")
    stored_other = (F.col("own_min").isNotNull()
                    & ((F.col("own_min") != F.col("provider_id")) | (F.col("own_max") != F.col("provider_id"))))
    edges = valid.where(
        (F.col("action") == "approve_claim") & (F.col("_status") == "pending") & F.col("_p").isNotNull()
        & (F.col("_first_reject").isNull() | (F.col("_first_reject") > F.col("seq")))
        & ~F.coalesce(stored_other, F.lit(False)))
    matched = greedy_accept(edges.select("seq", "user_id", "provider_id", "claim_id", "ts"), "seq",
                            ["user_id", "provider_id"])
    by_provider = matched.select("provider_id", F.col("seq").alias("_p_seq"))
    by_user = matched.select("user_id", F.col("provider_id").alias("_u_pid"), F.col("seq").alias("_u_seq"))
    v = valid.join(by_provider, "provider_id", "left").join(by_user, "user_id", "left")
    not_pending = ((F.col("_status") != "pending") | (F.col("_p_seq") < F.col("seq"))
                   | (F.col("_first_reject") < F.col("seq")))
    owns_other = F.coalesce(stored_other, F.lit(False)) | (
        (F.col("_u_pid") != F.col("provider_id")) & (F.col("_u_seq") < F.col("seq")))
    decided = v.select("seq", F.when(not_pending, F.lit("not_pending"))
                       .when(F.col("action") == "reject_claim", F.lit("rejected"))
                       .when(F.col("_p").isNull(), F.lit("unknown_provider"))
                       .when(owns_other, F.lit("owns_other"))
                       .otherwise(F.lit("approved")).alias("outcome"))
    outcomes = r.join(decided, "seq", "left").select(
        "seq", F.when(F.col("_admin").isNull(), F.lit("forbidden"))
        .when(F.col("_status").isNull(), F.lit("unknown_claim")).otherwise(F.col("outcome")).alias("outcome"))
    # New claim states: approvals, the approved provider's other pending claims,
    # and successful rejections.
    rejected = (v.join(decided, "seq").where(F.col("outcome") == "rejected")
                .select("claim_id", F.lit("rejected").alias("_new"), F.col("ts").alias("_ts")))
    approved = matched.select("claim_id", F.lit("approved").alias("_new"), F.col("ts").alias("_ts"))
    # Other claims of an approved provider still pending at the approval: the
    # successful rejections all come before it, so they are excluded here.
    swept = (claims.where(F.col("status") == "pending")
             .select(F.col("id").alias("claim_id"), "provider_id")
             .join(matched.select("provider_id", F.col("claim_id").alias("_won"), F.col("ts").alias("_ts")),
                   "provider_id")
             .where(F.col("claim_id") != F.col("_won"))
             .join(rejected.select("claim_id"), "claim_id", "left_anti")
             .select("claim_id", F.lit("rejected").alias("_new"), "_ts"))
    changes = approved.unionByName(swept).unionByName(rejected)
    new_claims = (claims.join(changes.withColumnRenamed("claim_id", "id"), "id", "left")
                  .select("id", "user_id", "provider_id", F.coalesce("_new", "status").alias("status"),
                          "created_at", F.coalesce("_ts", "updated_at").alias("updated_at")))
    owners = matched.select(F.col("provider_id").alias("id"), F.col("user_id").alias("_owner"))
    new_providers = (providers.join(owners, "id", "left")
                     .withColumn("user_id", F.coalesce("_owner", "user_id"))
                     .withColumn("verified", F.col("verified") | F.col("_owner").isNotNull())
                     .drop("_owner").select(*providers.columns))
    return Merge(outcomes, {"claim_requests": new_claims, "providers": new_providers})


# --- providers ----------------------------------------------------------------

def set_verification(providers: DataFrame, users: DataFrame, requests: DataFrame) -> Merge:
    """Admin verify/unverify: the applied request with the highest seq per
    provider sets ``verified``; owner and other fields stay."""
    reqs = batch(requests, "verify", "unverify")
    admins = users.where(F.col("is_admin")).select(F.col("id").alias("user_id"),
                                                   F.lit(True).alias("_admin"))
    j = _is_stored(left_join_spreading_nulls(reqs, admins, "user_id", spread_by="seq"),
                   "provider_id", providers, "_p")
    j = j.withColumn("outcome", first_reason((F.col("_admin").isNull(), "forbidden"),
                                              (~F.col("_p"), "unknown_provider"), ok="applied"))
    last = (j.where(F.col("outcome") == "applied").groupBy("provider_id")
            .agg(F.max_by(F.col("action") == "verify", "seq").alias("_v")))
    changed = (providers.join(last.withColumnRenamed("provider_id", "id"), "id", "inner")
               .select("id", F.col("_v").alias("verified"), (F.col("_v") != F.col("verified")).alias("changed")))
    new_providers = (providers.join(last.withColumnRenamed("provider_id", "id"), "id", "left")
                     .withColumn("verified", F.coalesce("_v", "verified")).drop("_v")
                     .select(*providers.columns))
    return Merge(j.select("seq", "outcome"), {"providers": new_providers}, {"changed": changed})


PROFILE_FIELDS = ("business_name", "phone", "website", "linkedin_url", "logo_url", "cover_image", "about")


def update_profiles(providers: DataFrame, requests: DataFrame) -> Merge:
    """Owners' profile edits: the valid edit with the highest seq per owned
    provider replaces seven fields, each trimmed (blank becomes ''); a missing
    optional field becomes NULL."""
    reqs = batch(requests, "update_profile")
    v = J.parse_body("body")
    bad = F.size(J.body_invalid_fields("update_profile", F.col("body"))) > 0
    owners = providers.where(F.col("user_id").isNotNull()).select("user_id").distinct() \
        .withColumn("_owner", F.lit(True))
    j = left_join_spreading_nulls(reqs.withColumn("_bad", bad), owners, "user_id", spread_by="seq")
    j = j.withColumn("outcome", first_reason((F.col("_bad"), "invalid"),
                                              (F.col("_owner").isNull(), "not_owner"), ok="applied"))
    vals = F.struct(*[trim_ws(J.json_string(v, f)).alias(f) for f in PROFILE_FIELDS])
    last = (j.where(F.col("outcome") == "applied").withColumn("_vals", vals)
            .groupBy("user_id").agg(F.max_by("_vals", "seq").alias("_new")))
    # Ownerless providers (NULL user_id) can be most of the table.
    hit = left_join_spreading_nulls(providers, last, "user_id", spread_by="id")
    new_providers = hit.select(*[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
                                 if c in PROFILE_FIELDS else F.col(c) for c in providers.columns])
    changed = hit.where(F.col("_new").isNotNull()).select(
        "id", "user_id", *[F.col(f"_new.{c}").alias(c) for c in PROFILE_FIELDS])
    return Merge(j.select("seq", "outcome"), {"providers": new_providers}, {"changed": changed})


# --- services -----------------------------------------------------------------

def service_values(e: Column, cat_image: Column) -> list[Column]:
    """Stored values of a service record: title and description trimmed, price
    trimmed (NULL when missing or empty), image trimmed or the category's."""
    price = J.json_string(e, "price")
    image = J.json_string(e, "image_url")
    return [trim_ws(J.json_string(e, "service_title")).alias("title"),
            trim_ws(J.json_string(e, "description")).alias("description"),
            F.when(price.isNull() | (price == ""), F.lit(None).cast("string"))
            .otherwise(trim_ws(price)).alias("price"),
            F.when(image.isNull() | (image == ""), cat_image).otherwise(trim_ws(image)).alias("image_url")]


def add_services(providers: DataFrame, services: DataFrame, categories: DataFrame,
                 requests: DataFrame) -> Merge:
    """Owners adding services: invalid body, not an owner, unknown category or
    no stored service to inherit a location from are rejected; otherwise a new
    service in the location of the provider's first service."""
    reqs = batch(requests, "add_service")
    v = J.parse_body("body")
    bad = F.size(J.body_invalid_fields("add_service", F.col("body"))) > 0
    owned = providers.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("id").alias("_pid"))
    firsts = (services.where(F.col("provider_id").isNotNull()).groupBy("provider_id")
              .agg(F.min_by("location_id", "id").alias("_loc"))
              .withColumnRenamed("provider_id", "_pid").withColumn("_has", F.lit(True)))
    cats = categories.select(F.col("id").alias("_cat"), F.col("image_url").alias("_cat_image"))
    j = reqs.withColumn("_bad", bad).withColumn("_cat", J.json_long(v, "category_id"))
    j = left_join_spreading_nulls(j, owned, "user_id", spread_by="seq")
    j = (j.join(cats, "_cat", "left")
         .transform(lambda d: left_join_spreading_nulls(d, firsts, "_pid", spread_by="seq")))
    j = j.withColumn("outcome", first_reason(
        (F.col("_bad"), "invalid"), (F.col("_pid").isNull(), "not_owner"),
        (F.col("_cat_image").isNull(), "unknown_category"), (F.col("_has").isNull(), "no_location"),
        ok="added"))
    added = positions(j.where(F.col("outcome") == "added"), [F.col("seq").asc()], name="_r")
    rows = added.select("seq", (_max_id(services) + F.col("_r")).cast("long").alias("id"),
                        F.col("_pid").alias("provider_id"), F.col("_cat").alias("category_id"),
                        *service_values(v, F.col("_cat_image")), F.col("_loc").alias("location_id"))
    new_services = services.unionByName(rows.select(*services.columns))
    return Merge(j.select("seq", "outcome"), {"services": new_services}, {"added": rows})


def delete_services(providers: DataFrame, services: DataFrame, requests: DataFrame) -> Merge:
    """Owners deleting their services; the first valid request per service
    deletes it, anything else is 'not_found'.  Locations stay."""
    reqs = batch(requests, "delete_service").select("seq", "user_id", "service_id")
    owned = providers.where(F.col("user_id").isNotNull()).select("user_id", F.col("id").alias("_pid"))
    svc = services.select(F.col("id").alias("service_id"), F.col("provider_id").alias("_pid"))
    ok = reqs.join(svc, "service_id", "inner").join(owned, ["user_id", "_pid"], "inner")
    first = ok.groupBy("service_id").agg(F.min("seq").alias("seq"), F.first("_pid").alias("provider_id"))
    out = reqs.join(first.select("seq", F.lit(True).alias("_d")), "seq", "left").select(
        "seq", F.when(F.col("_d").isNotNull(), F.lit("deleted")).otherwise(F.lit("not_found")).alias("outcome"))
    remaining = services.join(first.select(F.col("service_id").alias("id")), "id", "left_anti")
    return Merge(out, {"services": remaining},
                 {"deleted": first.select("service_id", "seq", "provider_id")})


def delete_providers(providers: DataFrame, services: DataFrame, locations: DataFrame,
                     ratings: DataFrame, requests: DataFrame) -> Merge:
    """Owners deleting their provider: unknown (or already deleted), not the
    owner, or rated providers are refused; otherwise the provider, its
    services, and every location that no remaining service uses go."""
    reqs = batch(requests, "delete_provider").select("seq", "user_id", "provider_id")
    provs = providers.select(F.col("id").alias("provider_id"), F.col("user_id").alias("_owner"),
                             F.lit(True).alias("_p"))
    rated = ratings.select("provider_id").distinct().withColumn("_rated", F.lit(True))
    j = reqs.join(provs, "provider_id", "left").join(rated, "provider_id", "left")
    ok = j.where(F.col("_p").isNotNull() & (F.col("_owner") == F.col("user_id")) & F.col("_rated").isNull())
    gone = ok.groupBy("provider_id").agg(F.min("seq").alias("_dseq"))
    j = j.join(gone, "provider_id", "left")
    out = j.select("seq", first_reason(
        (F.col("_p").isNull() | (F.col("_dseq") < F.col("seq")), "unknown_provider"),
        (F.col("_owner").isNull() | ~F.col("_owner").eqNullSafe(F.col("user_id")), "forbidden"),
        (F.col("_rated").isNotNull(), "has_ratings"), ok="deleted").alias("outcome"))
    svc = left_join_spreading_nulls(services, gone, "provider_id", spread_by="id")
    dead_svc = svc.where(F.col("_dseq").isNotNull())
    # A location goes when every service using it is deleted; the request that
    # deletes the last of them deletes the location.
    loc_use = (svc.where(F.col("location_id").isNotNull()).groupBy("location_id")
               .agg(F.count_if(F.col("_dseq").isNull()).alias("_alive"), F.max("_dseq").alias("_lseq"))
               .where((F.col("_alive") == 0) & F.col("_lseq").isNotNull()))
    loc_use = loc_use.join(locations.select(F.col("id").alias("location_id")), "location_id", "left_semi")
    deleted = (gone.select(F.lit("provider").alias("kind"), F.col("provider_id").alias("id"),
                           F.col("_dseq").alias("seq"))
               .unionByName(dead_svc.select(F.lit("service").alias("kind"), "id", F.col("_dseq").alias("seq")))
               .unionByName(loc_use.select(F.lit("location").alias("kind"), F.col("location_id").alias("id"),
                                           F.col("_lseq").alias("seq"))))
    tables = {
        "providers": providers.join(gone.select(F.col("provider_id").alias("id")), "id", "left_anti"),
        "services": services.join(dead_svc.select("id"), "id", "left_anti"),
        "locations": locations.join(loc_use.select(F.col("location_id").alias("id")), "id", "left_anti"),
    }
    return Merge(out, tables, {"deleted": deleted})


# --- users and sessions -------------------------------------------------------

def merge_signups(users: DataFrame, requests: DataFrame) -> Merge:
    """Signups: username trimmed (case kept), email trimmed and lower-cased; a
    signup is 'taken' when either equals a stored or earlier accepted value.
    Rejected signups reserve nothing (greedy rounds over the two keys)."""
    reqs = batch(requests, "signup")
    v = J.parse_body("body")
    bad = F.size(J.body_invalid_fields("signup", F.col("body"))) > 0
    norm = reqs.select("seq", "ts", bad.alias("_bad"),
                       trim_ws(J.json_string(v, "username")).alias("username"),
                       F.lower(trim_ws(J.json_string(v, "email"))).alias("email"))
    cand = (norm.where(~F.col("_bad"))
            .join(users.select("username").distinct(), "username", "left_anti")
            .join(users.select("email").distinct(), "email", "left_anti"))
    accepted = greedy_accept(cand.select("seq", "username", "email"), "seq", ["username", "email"])
    ranked = positions(accepted, [F.col("seq").asc()], name="_r").withColumn(
        "user_id", (_max_id(users) + F.col("_r")).cast("long"))
    out = norm.join(ranked.select("seq", "user_id"), "seq", "left").select(
        "seq", F.when(F.col("_bad"), F.lit("invalid")).when(F.col("user_id").isNull(), F.lit("taken"))
        .otherwise(F.lit("accepted")).alias("outcome"), "user_id",
        F.when(~F.col("_bad"), F.col("username")).alias("username"),
        F.when(~F.col("_bad"), F.col("email")).alias("email"))
    new_users = ranked.select(F.col("user_id").alias("id"), "username", "email",
                              F.lit(False).alias("is_admin"))
    return Merge(out, {"users": users.unionByName(new_users)})


def token_hash(token: Column) -> Column:
    """Lower-case hex SHA-256 of the token's UTF-8 bytes."""
    return F.sha2(token, 256)


def session_retention(sessions: DataFrame, requests: DataFrame, as_of=None) -> DataFrame:
    """Sessions after adding a seven-day session per login, removing every
    session whose token was logged out, and dropping those expired at
    ``as_of`` (default: the latest request time)."""
    logins = (batch(requests, "login").where(F.col("user_id").isNotNull() & F.col("token").isNotNull())
              .select(token_hash(F.col("token")).alias("token_hash"), "user_id",
                      F.col("ts").alias("created_at"),
                      (F.col("ts") + F.expr("INTERVAL 7 DAYS")).alias("expires_at")))
    logouts = (batch(requests, "logout").where(F.col("token").isNotNull())
               .select(token_hash(F.col("token")).alias("token_hash")).distinct())
    cut = (batch(requests, "login", "logout").select(F.max("ts")).scalar()
           if as_of is None else F.lit(as_of).cast("timestamp"))
    merged = sessions.select("token_hash", "user_id", "created_at", "expires_at").unionByName(logins)
    latest = merged.groupBy("token_hash").agg(
        F.max_by(F.struct("user_id", "created_at", "expires_at"), "created_at").alias("s"))
    return (latest.join(logouts, "token_hash", "left_anti").where(F.col("s.expires_at") > cut)
            .select("token_hash", "s.user_id", "s.created_at", "s.expires_at"))


def attribute_requests(requests: DataFrame, sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Who made each request: 'no_token', 'unknown_session' (no session, or one
    created after the request), 'expired' (expires_at <= ts),
    'missing_account', 'admin' or 'user', with the session's user id for the
    last three."""
    reqs = requests.select("seq", "ts", "token").distinct()
    sess = sessions.select("token_hash", F.col("user_id").alias("_su"), F.col("created_at").alias("_sc"),
                           F.col("expires_at").alias("_se"))
    us = users.select(F.col("id").alias("_su"), F.col("is_admin").alias("_admin"))
    hashed = reqs.withColumn("token_hash", F.when(F.col("token").isNotNull() & (F.col("token") != ""),
                                                  token_hash(F.col("token"))))
    j = left_join_spreading_nulls(left_join_spreading_nulls(hashed, sess, "token_hash", spread_by="seq"),
                                  us, "_su", spread_by="seq")
    label = first_reason(
        (F.col("token").isNull() | (F.col("token") == ""), "no_token"),
        (F.col("_sc").isNull() | (F.col("_sc") > F.col("ts")), "unknown_session"),
        (F.col("_se") <= F.col("ts"), "expired"), (F.col("_admin").isNull(), "missing_account"),
        (F.col("_admin"), "admin"), ok="user")
    return j.select("seq", F.when(label.isin("missing_account", "admin", "user"), F.col("_su"))
                    .alias("session_user_id"), label.alias("label"))


# --- provider documents -------------------------------------------------------

DOC_STRINGS = ("business_name", "phone", "email", "website", "linkedin_url", "about",
               "imported_from", "area", "city", "state", "address")


def read_provider_docs(requests: DataFrame) -> DataFrame:
    """Register and import documents flattened to one row per listed service
    (position from 1), or one row with NULL position when there is none; a body
    that is not a JSON object gives one row with ``parse_ok`` false."""
    reqs = batch(requests, "register_provider", "import_provider")
    v = J.parse_body("body")
    ok = J.is_object(v)
    docs = reqs.select("seq", "action", "user_id", "ts", ok.alias("parse_ok"),
                       *[F.when(ok, J.json_string(v, f)).alias(f) for f in DOC_STRINGS],
                       F.when(ok, J.json_double(v, "longitude")).alias("longitude"),
                       F.when(ok, J.json_double(v, "latitude")).alias("latitude"),
                       F.when(ok, J.json_array(v, "services")).alias("_svc"))
    flat = docs.select("*", F.posexplode_outer("_svc").alias("_p0", "_e"))
    e = F.col("_e")
    return flat.select(
        "seq", "action", "user_id", "ts", "parse_ok",
        F.when(F.col("_p0").isNotNull(), F.col("_p0") + 1).cast("int").alias("position"),
        *DOC_STRINGS, "longitude", "latitude",
        J.json_long(e, "category_id").alias("category_id"),
        J.json_string(e, "service_title").alias("service_title"),
        J.json_string(e, "description").alias("description"),
        J.json_string(e, "price").alias("price"), J.json_string(e, "image_url").alias("image_url"),
        F.when(F.col("_e").isNotNull(), F.to_json(F.col("_e"))).alias("_element"))


def check_references(docs: DataFrame, categories: DataFrame) -> DataFrame:
    """Documents listing a service whose (non-NULL) category id is unknown: the
    unknown id at the lowest position and how many services have one."""
    cats = categories.select(F.col("id").alias("category_id"))
    bad = (docs.where(F.col("category_id").isNotNull())
           .join(cats, "category_id", "left_anti"))
    return bad.groupBy("seq", "action").agg(
        F.min_by("category_id", "position").alias("first_unknown_category"),
        F.count(F.lit(1)).cast("long").alias("unknown_count"))


def _opt(c: str) -> Column:
    """Optional document string: NULL when missing or '', else trimmed."""
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(None).cast("string")).otherwise(trim_ws(c))


def document_services(docs: DataFrame, categories: DataFrame, service_id: Column) -> DataFrame:
    """Stored rows for the services listed in accepted documents (with their
    ``_provider_id`` and ``_location_id``)."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("image_url").alias("_cat_image"))
    return docs.where(F.col("position").isNotNull()).join(cats, "category_id", "left").select(
        service_id.cast("long").alias("id"),
        trim_ws("service_title").alias("title"),
        F.when(F.col("image_url").isNull() | (F.col("image_url") == ""), F.col("_cat_image"))
        .otherwise(trim_ws("image_url")).alias("image_url"),
        trim_ws("description").alias("description"),
        F.when(F.col("price").isNull() | (F.col("price") == ""), F.lit(None).cast("string"))
        .otherwise(trim_ws("price")).alias("price"),
        F.col("_location_id").alias("location_id"), F.col("_provider_id").alias("provider_id"),
        "category_id")


def _new_services(docs_created: DataFrame, categories: DataFrame, services: DataFrame) -> DataFrame:
    ranked = positions(docs_created.where(F.col("position").isNotNull()),
                       [F.col("_prank").asc(), F.col("position").asc()], name="_sr")
    return document_services(ranked, categories, _max_id(services) + F.col("_sr"))


def registered_providers(head: DataFrame) -> DataFrame:
    """Stored provider rows for accepted registrations (one row each, with
    ``_provider_id`` and the user's ``_email``)."""
    return head.select(
        F.col("_provider_id").alias("id"), "user_id", trim_ws("business_name").alias("business_name"),
        trim_ws("phone").alias("phone"), _opt("website").alias("website"),
        _opt("linkedin_url").alias("linkedin_url"), F.lit(None).cast("string").alias("about"),
        F.lit(None).cast("string").alias("logo_url"), F.lit(None).cast("string").alias("cover_image"),
        F.col("_email").alias("email"), F.lit(False).alias("is_imported"),
        F.lit(None).cast("string").alias("imported_from"), F.lit(False).alias("verified"),
        F.col("ts").alias("created_at"))


def imported_providers(head: DataFrame) -> DataFrame:
    """Stored provider rows for accepted import documents (one row each, with
    ``_provider_id``)."""
    return head.select(
        F.col("_provider_id").alias("id"), F.lit(None).cast("long").alias("user_id"),
        trim_ws("business_name").alias("business_name"), trim_ws("phone").alias("phone"),
        _opt("website").alias("website"), _opt("linkedin_url").alias("linkedin_url"),
        _opt("about").alias("about"), F.lit(None).cast("string").alias("logo_url"),
        F.lit(None).cast("string").alias("cover_image"), _import_email().alias("email"),
        F.lit(True).alias("is_imported"), _import_source().alias("imported_from"), F.lit(False).alias("verified"),
        F.col("ts").alias("created_at"))


def _import_email() -> Column:
    return F.when(F.col("email").isNull() | (F.col("email") == ""), F.lit(None).cast("string")) \
        .otherwise(F.lower(trim_ws("email")))


def _import_source() -> Column:
    return F.when(F.col("imported_from").isNull() | (F.col("imported_from") == ""), F.lit("seed")) \
        .otherwise(trim_ws("imported_from"))


def names_a_place() -> Column:
    """Whether an import document has the city and state that a location needs."""
    return (F.col("city").isNotNull() & (F.col("city") != "") & F.col("state").isNotNull()
            & (F.col("state") != ""))


def document_locations(head: DataFrame) -> DataFrame:
    """Stored location rows for accepted documents that have a ``_location_id``."""
    return head.where(F.col("_location_id").isNotNull()).select(
        F.col("_location_id").alias("id"), _opt("area").alias("area"), trim_ws("city").alias("city"),
        trim_ws("state").alias("state"), _opt("address").alias("address"), "longitude", "latitude")


def _doc_outcome_base(requests: DataFrame, action: str, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    reqs = batch(requests, action)
    bad = F.size(J.body_invalid_fields(action, F.col("body"))) > 0
    judged = reqs.select("seq", "user_id", "ts", bad.alias("_bad"))
    docs = read_provider_docs(requests.where(F.col("action") == action))
    unknown = check_references(docs, categories).select("seq", F.lit(True).alias("_unknown"))
    return judged.join(unknown, "seq", "left"), docs


def register_providers(db, requests: DataFrame) -> Merge:
    """Signed-in users registering a provider: unknown user, invalid document,
    already owning a provider (stored or created earlier in the batch) or an
    unknown category are refused; otherwise one provider with the user's
    email, one location and its services."""
    judged, docs = _doc_outcome_base(requests, "register_provider", db.categories)
    users = db.users.select(F.col("id").alias("user_id"), F.col("email").alias("_email"))
    owners = db.providers.where(F.col("user_id").isNotNull()).select("user_id").distinct() \
        .withColumn("_owner", F.lit(True))
    j = left_join_spreading_nulls(left_join_spreading_nulls(judged, users, "user_id", spread_by="seq"),
                                  owners, "user_id", spread_by="seq")
    passing = j.where(F.col("_email").isNotNull() & ~F.col("_bad") & F.col("_owner").isNull()
                      & F.col("_unknown").isNull())
    first = passing.groupBy("user_id").agg(F.min("seq").alias("_cseq"))
    j = left_join_spreading_nulls(j, first, "user_id", spread_by="seq")
    outcome = first_reason(
        (F.col("_email").isNull(), "no_user"), (F.col("_bad"), "invalid"),
        (F.col("_owner").isNotNull() | (F.col("_cseq") < F.col("seq")), "has_provider"),
        (F.col("_unknown").isNotNull(), "unknown_category"), ok="created")
    j = j.withColumn("outcome", outcome)
    created = positions(j.where(F.col("outcome") == "created"), [F.col("seq").asc()], name="_prank")
    created = created.withColumn("_provider_id", (_max_id(db.providers) + F.col("_prank")).cast("long")) \
        .withColumn("_location_id", (_max_id(db.locations) + F.col("_prank")).cast("long"))
    cdocs = docs.join(created.select("seq", "_prank", "_provider_id", "_location_id", "_email"), "seq", "inner")
    head = cdocs.where((F.col("position").isNull()) | (F.col("position") == 1))
    new_providers, new_locations = registered_providers(head), document_locations(head)
    new_services = _new_services(cdocs, db.categories, db.services)
    counts = new_services.groupBy(F.col("provider_id").alias("_provider_id")).agg(
        F.count(F.lit(1)).cast("int").alias("service_count"))
    out = (j.join(created.select("seq", "_provider_id"), "seq", "left").join(counts, "_provider_id", "left")
           .select("seq", "outcome", F.col("_provider_id").alias("provider_id"),
                   F.when(F.col("_provider_id").isNotNull(), F.coalesce("service_count", F.lit(0)))
                   .cast("int").alias("service_count")))
    tables = {"providers": db.providers.unionByName(new_providers),
              "locations": db.locations.unionByName(new_locations),
              "services": db.services.unionByName(new_services.select(*db.services.columns))}
    return Merge(out, tables)


def import_provider_documents(db, requests: DataFrame) -> Merge:
    """Provider import documents: ownerless, unverified, imported providers with
    an optional location (when city and state are both non-empty) and optional
    services; no deduplication and no placeholder."""
    judged, docs = _doc_outcome_base(requests, "import_provider", db.categories)
    j = judged.withColumn("outcome", first_reason(
        (F.col("_bad"), "invalid"), (F.col("_unknown").isNotNull(), "unknown_category"), ok="imported"))
    created = positions(j.where(F.col("outcome") == "imported"), [F.col("seq").asc()], name="_prank") \
        .withColumn("_provider_id", (_max_id(db.providers) + F.col("_prank")).cast("long"))
    cdocs = docs.join(created.select("seq", "_prank", "_provider_id"), "seq", "inner")
    head = cdocs.where(F.col("position").isNull() | (F.col("position") == 1))
    located = positions(head.where(names_a_place()), [F.col("_prank").asc()], name="_lrank") \
        .withColumn("_location_id", (_max_id(db.locations) + F.col("_lrank")).cast("long"))
    head = head.join(located.select("seq", "_location_id"), "seq", "left")
    cdocs = cdocs.join(located.select("seq", "_location_id"), "seq", "left")
    new_providers, new_locations = imported_providers(head), document_locations(head)
    new_services = _new_services(cdocs, db.categories, db.services)
    counts = new_services.groupBy(F.col("provider_id").alias("_provider_id")).agg(
        F.count(F.lit(1)).cast("int").alias("service_count"))
    info = head.select("_provider_id", _import_email().alias("email"), _import_source().alias("imported_from"),
                       F.col("_location_id").isNotNull().alias("has_location"))
    out = (j.join(created.select("seq", "_provider_id"), "seq", "left")
           .join(info, "_provider_id", "left").join(counts, "_provider_id", "left")
           .select("seq", "outcome", F.col("_provider_id").alias("provider_id"), "email", "imported_from",
                   "has_location",
                   F.when(F.col("_provider_id").isNotNull(), F.coalesce("service_count", F.lit(0)))
                   .cast("int").alias("service_count")))
    tables = {"providers": db.providers.unionByName(new_providers),
              "locations": db.locations.unionByName(new_locations),
              "services": db.services.unionByName(new_services.select(*db.services.columns))}
    return Merge(out, tables)


def validate_records(requests: DataFrame) -> DataFrame:
    """For each request with a body or a score: the sorted names of the fields
    that break the request rules (empty when valid).  Each action is checked
    with its own rules only, one filtered pass per action."""
    parts = [batch(requests, a).select("seq", "action", J.body_invalid_fields(a, F.col("body"))
                                       .alias("invalid_fields"))
             for a in J.BODY_ACTIONS]
    rate = batch(requests, "rate")
    parts.append(rate.select("seq", "action", J.rate_invalid_fields(
        F.col("provider_id"), F.col("score"), F.col("comment")).alias("invalid_fields")))
    return reduce(DataFrame.unionByName, parts)
