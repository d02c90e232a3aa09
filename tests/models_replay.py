"""A change log applied one request after another, on plain Python rows."""

from __future__ import annotations

from models_docs import PROFILE, _s, body, invalid_fields, is_int, is_str


class Walk:
    """The directory as dictionaries by id; :meth:`apply` changes it as one request does."""

    def __init__(self, tables: dict[str, list[dict]]):
        def by_id(name):
            return {r["id"]: dict(r) for r in tables[name]}
        self.users, self.providers, self.services = by_id("users"), by_id("providers"), by_id("services")
        self.locations, self.claims = set(by_id("locations")), by_id("claim_requests")
        self.categories = set(by_id("categories"))
        self.rated = {r["provider_id"] for r in tables["ratings"]}
        self.scores = {}
        self.last = {"p": max(self.providers), "s": max(self.services), "l": max(self.locations),
                     "c": max(self.claims, default=0), "u": max(self.users)}

    def new_id(self, kind):
        self.last[kind] += 1
        return self.last[kind]

    def owned(self, user):
        return next((i for i, p in sorted(self.providers.items()) if user is not None and p["user_id"] == user), None)

    def apply(self, r) -> str:
        return getattr(self, "do_" + r["action"])(r, r["user_id"], r["provider_id"])

    def is_admin(self, user):
        return user in self.users and self.users[user]["is_admin"]

    def do_login(self, r, user, pid):
        return "applied"

    do_logout = do_login

    def do_signup(self, r, user, pid):
        if invalid_fields(r):
            return "invalid"
        name, email = body(r)["username"].strip(), body(r)["email"].strip().lower()
        if any(u["username"] == name or u["email"] == email for u in self.users.values()):
            return "taken"
        self.users[self.new_id("u")] = {"username": name, "email": email, "is_admin": False}
        return "accepted"

    def do_rate(self, r, user, pid):
        if user not in self.users:
            return "unknown_user"
        if pid not in self.providers:
            return "unknown_provider"
        if r["score"] is None or not 1 <= r["score"] <= 5:
            return "invalid_score"
        if r["comment"] is not None and len(r["comment"]) > 1000:
            return "comment_too_long"
        self.rated.add(pid)
        self.scores[user, pid] = r["score"]
        return "applied"

    def do_claim(self, r, user, pid):
        if user is None:
            return "no_user"
        if pid not in self.providers:
            return "unknown_provider"
        p = self.providers[pid]
        if p["verified"]:
            return "already_verified"
        if p["user_id"] == user:
            return "own_provider"
        if self.owned(user) is not None:
            return "owns_other"
        if any(c["user_id"] == user and c["provider_id"] == pid and c["status"] != "rejected"
               for c in self.claims.values()):
            return "active_claim"
        self.claims[self.new_id("c")] = {"user_id": user, "provider_id": pid, "status": "pending",
                                         "updated_at": r["ts"]}
        return "added"

    def do_reject_claim(self, r, user, pid):
        if not self.is_admin(user):
            return "forbidden"
        claim = self.claims.get(r["claim_id"])
        if claim is None:
            return "unknown_claim"
        if claim["status"] != "pending":
            return "not_pending"
        if r["action"] == "reject_claim":
            claim.update(status="rejected", updated_at=r["ts"])
            return "rejected"
        if claim["provider_id"] not in self.providers:
            return "unknown_provider"
        if self.owned(claim["user_id"]) not in (None, claim["provider_id"]):
            return "owns_other"
        for c in self.claims.values():
            if c["provider_id"] == claim["provider_id"] and c["status"] == "pending":
                c.update(status="rejected", updated_at=r["ts"])
        claim["status"] = "approved"
        self.providers[claim["provider_id"]].update(user_id=claim["user_id"], verified=True)
        return "approved"

    do_approve_claim = do_reject_claim

    def do_verify(self, r, user, pid):
        if not self.is_admin(user):
            return "forbidden"
        if pid not in self.providers:
            return "unknown_provider"
        self.providers[pid]["verified"] = r["action"] == "verify"
        return "applied"

    do_unverify = do_verify

    def do_update_profile(self, r, user, pid):
        if invalid_fields(r):
            return "invalid"
        if self.owned(user) is None:
            return "not_owner"
        values = body(r)
        self.providers[self.owned(user)].update({k: values[k].strip() if is_str(values.get(k)) else None for k in PROFILE})
        return "applied"

    def do_add_service(self, r, user, pid):
        if invalid_fields(r):
            return "invalid"
        own = self.owned(user)
        if own is None:
            return "not_owner"
        if body(r)["category_id"] not in self.categories:
            return "unknown_category"
        offers = [i for i, s in self.services.items() if s["provider_id"] == own]
        if not offers:
            return "no_location"
        self.services[self.new_id("s")] = {"provider_id": own, "location_id": self.services[min(offers)]["location_id"],
                                           "title": body(r)["service_title"].strip()}
        return "added"

    def do_delete_service(self, r, user, pid):
        service = self.services.get(r["service_id"])
        if service is None or self.owned(user) is None or service["provider_id"] != self.owned(user):
            return "not_found"
        del self.services[r["service_id"]]
        return "deleted"

    def do_delete_provider(self, r, user, pid):
        if pid not in self.providers:
            return "unknown_provider"
        if user is None or self.providers[pid]["user_id"] != user:
            return "forbidden"
        if pid in self.rated:
            return "has_ratings"
        del self.providers[pid]
        used = {s["location_id"] for s in self.services.values() if s["provider_id"] == pid}
        self.services = {i: s for i, s in self.services.items() if s["provider_id"] != pid}
        self.locations -= used - {s["location_id"] for s in self.services.values()}
        return "deleted"

    def do_register_provider(self, r, user, pid):
        register = r["action"] == "register_provider"
        if register and user not in self.users:
            return "no_user"
        if invalid_fields(r):
            return "invalid"
        if register and self.owned(user) is not None:
            return "has_provider"
        d = body(r)
        offers = d.get("services") or []
        if any(is_int(e.get("category_id")) and e["category_id"] not in self.categories for e in offers):
            return "unknown_category"
        new = self.new_id("p")
        self.providers[new] = {"user_id": user if register else None, "verified": False,
                               "business_name": d["business_name"].strip()}
        place = self.new_id("l") if register or _s(d, "city") and _s(d, "state") else None
        self.locations |= {place} - {None}
        for e in offers:
            self.services[self.new_id("s")] = {"provider_id": new, "location_id": place,
                                               "title": e["service_title"].strip()}
        return "created" if register else "imported"

    do_import_provider = do_register_provider
