"""Conversation repair against all edits of short conversations.  All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from dirkit.llm import turn_repair

WELL_FORMED = re.compile("(s?(ua)+)?")


def _fault(rows, i):
    role, text = rows[i]
    plain = re.sub("[\x20\x09-\x0d]", "", text)
    if not plain:
        return "blank"
    if rows[i] in rows[:i]:
        return "duplicate"
    return None if plain[-1] in ".!?" else "truncated"


def cheapest(rows):
    """(cost, audit, repaired lines) by trying every edit of every row and up to two insertions at every place."""
    faults = [_fault(rows, i) for i in range(len(rows))]
    fills = ["", "u", "a", "ua", "au"]
    best = None
    for edits in itertools.product("DKua", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and e != "D" for f, e in zip(faults, edits)):
            continue
        base = sum({"D": 3, "K": 0}.get(e, 2) + (f == "truncated" and e != "D") for f, e in zip(faults, edits))
        if best and base > best[0]:
            continue
        for gaps in itertools.product(fills, repeat=len(rows) + 1):
            cost = base + 2 * sum(map(len, gaps))
            if best and cost > best[0]:
                continue
            out, audit = [], ""
            for i, gap in enumerate(gaps):
                out += [({"u": "user", "a": "assistant"}[g], "") for g in gap]
                audit += "I" * len(gap)
                if i < len(rows):
                    e = edits[i]
                    audit += "R" if e in "ua" else e
                    if e != "D":
                        out.append((rows[i][0] if e == "K" else {"u": "user", "a": "assistant"}[e], rows[i][1]))
            if WELL_FORMED.fullmatch("".join(r[:1] or "-" for r, _ in out)):
                found = cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
                best = min(best, found) if best else found
    return best


def test_equals_all_edits_of_short_conversations(spark):
    rng = random.Random(3)
    talks = {}
    for conv_id in range(120):
        talks[conv_id] = [(rng.choice(["system", "user", "assistant", "tool", "user", "assistant"]),
                           rng.choice(["Yes.", "No!", "cut off", " \t", "", "Why? ", "ok."])) for _ in range(rng.randint(1, 4))]
    rows = [(c, t, role, text, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: r for r in turn_repair.repair_report(turns, turns).collect()}
    assert len(got) == len(talks)
    for conv_id, talk in talks.items():
        cost, audit, repaired = cheapest(talk)
        r = got[conv_id]
        assert (r.cost, r.audit) == (cost, audit), talk
        assert r.repaired_sha256 == hashlib.sha256(repaired.encode()).hexdigest(), talk
        faults = [_fault(talk, i) for i in range(len(talk))]
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[0] for role, _ in talk]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_odd_rows(spark):
    turns = spark.createDataFrame(
        [(1, None, "user", "Hi."), (1, 3, "assistant", "Hello."), (1, 7, None, "What?"), (1, 7, "user", None),
         (None, 1, "user", "Who?"), (2, None, "user", "Twice."), (2, None, "user", "Twice.")],
        "conv_id long, turn long, role string, text string")
    asked = turns.select("conv_id").union(spark.range(9, 10))
    got = {r.conv_id: r for r in turn_repair.repair_report(turns, asked).collect()}
    # Of the two rows of turn 7 the one without a role comes first.
    assert (got[1].gaps, got[1].blank, got[1].audit, got[1].cost) == (3, 1, "KKDD", 6)
    assert (got[2].gaps, got[2].duplicate, got[2].audit, got[2].cost) == (0, 1, "KDI", 5)
    assert got[None].audit == "KI"
    assert (got[9].cost, got[9].audit, got[9].repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
    assert turn_repair.repair_report(turns.limit(0), turns.limit(0)).count() == 0


def test_long_conversation_keeps_its_texts(spark):
    n = 20_000
    turns = spark.range(n).selectExpr("5L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role",
                                      "concat('Line ', id, '.') as text").where("turn != 10001")
    found = turn_repair.repairs(turns)
    row = found.first()
    assert row.gaps == 1 and row.cost == 2 and len(row.audit) == n and row.audit.count("K") == n - 1
    repaired = turn_repair.repaired_turns(turns, found).orderBy("position").collect()
    assert len(repaired) == n and [r.role for r in repaired[10000:10003]] == ["user", "assistant", "user"]
    assert repaired[10001].text == ""


@pytest.mark.parametrize("roles, allowed", [("sua", True), ("", True), ("s", False), ("uau", False), ("uaua", True)])
def test_parser_accepts_the_grammar(roles, allowed):
    parser = turn_repair.RoleParser()
    tops = [parser.start]
    for role in roles:
        tops = [t for top in tops for t in parser.shift(top, role)]
    assert any(cost == 0 for top in tops for cost, _ in parser.endings(top)) == allowed
