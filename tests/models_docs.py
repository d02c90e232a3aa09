"""Plain-Python models of request-body rules, document imports, profile edits,
added services, cards, profiles and browser search, for checking the jobs."""

from __future__ import annotations

import json
import math
import re

MISSING = object()


def body(r):
    try:
        v = json.loads(r["body"]) if r["body"] is not None else MISSING
    except ValueError:
        return MISSING
    return v


def is_str(v):
    return isinstance(v, str)


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def present(d, k):
    return k in d and d[k] is not None


def _len_ok(d, k, lo=None, hi=None):
    v = d.get(k)
    if not is_str(v):
        return False
    return (lo is None or len(v) >= lo) and (hi is None or len(v) <= hi)


def _service_bad(e):
    e = e if isinstance(e, dict) else {}
    out = set()
    if not is_int(e.get("category_id")):
        out.add("category_id")
    if not _len_ok(e, "service_title", 2):
        out.add("service_title")
    if not _len_ok(e, "description", 5):
        out.add("description")
    return out


def invalid_fields(r) -> list[str]:
    a = r["action"]
    if a == "rate":
        bad = set()
        if r["provider_id"] is None:
            bad.add("provider_id")
        if r["score"] is None or not 1 <= r["score"] <= 5:
            bad.add("score")
        if r["comment"] is not None and len(r["comment"]) > 1000:
            bad.add("comment")
        return sorted(bad)
    d = body(r)
    if not isinstance(d, dict):
        return ["body"]
    bad = set()
    if a in ("register_provider", "import_provider"):
        for k, lo in (("business_name", 2), ("phone", 5)):
            if not _len_ok(d, k, lo):
                bad.add(k)
        if a == "register_provider":
            for k in ("city", "state"):
                if not _len_ok(d, k, 2):
                    bad.add(k)
        svc = d.get("services")
        if a == "register_provider" and (not isinstance(svc, list) or len(svc) < 1):
            bad.add("services")
        if a == "import_provider" and present(d, "services") and not isinstance(svc, list):
            bad.add("services")
        if isinstance(svc, list):
            for e in svc:
                bad |= {f"services.{f}" for f in _service_bad(e)}
    elif a == "add_service":
        bad |= _service_bad(d)
    elif a == "update_profile":
        if not _len_ok(d, "business_name", 2, 160):
            bad.add("business_name")
        if not _len_ok(d, "phone", 5, 40):
            bad.add("phone")
        for k, hi in (("website", 2048), ("linkedin_url", 2048), ("logo_url", 2048), ("cover_image", 2048),
                      ("about", 3000)):
            if present(d, k) and not _len_ok(d, k, None, hi):
                bad.add(k)
    elif a == "signup":
        if not _len_ok(d, "username", 2, 80):
            bad.add("username")
        if not _len_ok(d, "email", 5, 255):
            bad.add("email")
    return sorted(bad)


def _s(d, k):
    v = d.get(k)
    return v if is_str(v) else None


def _f(d, k):
    v = d.get(k)
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _opt(v):
    return None if v is None or v == "" else v.strip()


PROFILE = ("business_name", "phone", "website", "linkedin_url", "logo_url", "cover_image", "about")


def card(row):
    desc = row["description"]
    if not desc:
        short = "Service available"
    else:
        t = desc.strip()
        if len(t) <= 75:
            short = t
        else:
            head = t[:75]
            sp = head.rfind(" ")
            short = (head[:sp] if sp > 0 else head) + "..."
    avg, cnt = row["average_rating"] or 0.0, row["total_ratings"] or 0
    full = math.floor(avg)
    half = (avg % 1) >= 0.5 and full < 5
    label = ("No ratings yet" if avg == 0 and cnt == 0 else
             f"{avg:.1f} · {cnt} {'review' if cnt == 1 else 'reviews'}")
    title = row["title"]
    ct = re.sub(r"\s+placeholder\s+service\.?$", "", (title or "").strip(), flags=re.I).strip() or "Service"
    return (row["id"], ct, short, full, half, 5 - full - int(half), label,
            row["provider_phone"] or "Contact for info", row["location_name"] or "Available now",
            row["image_url"] or "assets/img/gallery/list1.png")


def normalize(text):
    return re.sub(r"[^a-z0-9]+", " ", (text or "").lower()).strip()
