"""Repair the order of roles in conversations at the least cost.

A well-formed conversation is an optional system turn followed by pairs of a user's and an assistant's turn.  Real
ones have lost, doubled, cut off and mislabelled turns.  A generalised LR parser reads the turns by the role grammar
and tries four edits side by side: keep a turn, give it another role, delete it, or insert an empty one.  Its stacks
share their common parts, and where two ways lead to the same stack only the cheaper one goes on (the one with the
lesser audit if both cost the same), so the work per turn does not grow with the number of ways.

Rows are read in order of ``turn``, nulls first, then by role and text.  The parser streams over the sorted rows of a
partition and holds one row at a time plus one letter of audit a turn, so a very long conversation needs no memory for
its texts.

Defined cases: a null role or text counts as one space.  A null ``conv_id`` is a conversation of its own.  Repeated
rows are duplicates.  A conversation without rows appears only if it is asked for.  Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dirkit.llm.tables import written

#: The role grammar over role initials; the first rule's name is the whole conversation.
GRAMMAR = (("talk", ()), ("talk", ("turns",)), ("talk", ("s", "turns")),
           ("turns", ("u", "a")), ("turns", ("turns", "u", "a")))
#: Roles that an edit can give to a turn.
GIVEN = {"u": "user", "a": "assistant"}
#: Costs of the edits, and of leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

_SPACE = " \t\n\x0b\x0c\r"
_REPAIR = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
_EMPTY = hashlib.sha256(b"").hexdigest()


class RoleParser:
    """An LR(0) automaton of the grammar whose stacks are shared.

    A stack is a number; equal stacks have equal numbers, so stacks that meet again are one.  ``start`` is the empty
    stack.  Reductions are tried before every shift, all of them where the grammar leaves a choice."""

    def __init__(self, grammar=GRAMMAR):
        self.grammar = grammar
        self.names = {name for name, _ in grammar}
        self._numbers: dict = {}
        self._stacks: list = []
        self._moves: dict = {}
        self.start = self._number((self._closed({(i, 0) for i, (n, _) in enumerate(grammar) if n == grammar[0][0]}), None))

    def _number(self, stack) -> int:
        if stack not in self._numbers:
            self._numbers[stack] = len(self._stacks)
            self._stacks.append(stack)
        return self._numbers[stack]

    def _closed(self, items: set) -> frozenset:
        """The items (rule, position) with the rules of every name that may come next."""
        todo = list(items)
        while todo:
            rule, at = todo.pop()
            following = self.grammar[rule][1][at:at + 1]
            new = {(i, 0) for i, (name, _) in enumerate(self.grammar) if (name,) == following} - items
            items |= new
            todo += new
        return frozenset(items)

    def _pushed(self, stack: int, symbol: str) -> int | None:
        items = {(r, at + 1) for r, at in self._stacks[stack][0] if self.grammar[r][1][at:at + 1] == (symbol,)}
        return self._number((self._closed(items), stack)) if items else None

    def _reduced(self, stack: int) -> tuple[set, bool]:
        """All stacks that reductions make of this one, itself included, and whether one is a whole conversation."""
        found, todo, whole = {stack}, [stack], False
        while todo:
            top = todo.pop()
            for rule, at in self._stacks[top][0]:
                name, parts = self.grammar[rule]
                if at == len(parts):
                    below = top
                    for _ in parts:
                        below = self._stacks[below][1]
                    whole |= name == self.grammar[0][0] and below == self.start
                    nxt = self._pushed(below, name)
                    if nxt is not None and nxt not in found:
                        found.add(nxt)
                        todo.append(nxt)
        return found, whole

    def _reads_on(self, stack: int) -> bool:
        return any(set(self.grammar[r][1][at:at + 1]) - self.names for r, at in self._stacks[stack][0])

    def shift(self, stack: int, role: str) -> list[int]:
        """The stacks after a turn of this role, reduced as far as more turns can follow."""
        tops = set()
        for before in self._reduced(stack)[0]:
            after = self._pushed(before, role)
            if after is not None:
                reduced = self._reduced(after)[0]
                tops |= {r for r in reduced if self._reads_on(r)} or {after}
        return sorted(tops)

    def filled(self, stack: int) -> list[tuple[str, int]]:
        """(letters, stack) of this stack and of those that inserted turns lead to, each by the fewest."""
        seen, layer, out = {stack}, [stack], [("", stack)]
        while layer:
            after = {t for s in layer for role in GIVEN for t in self.shift(s, role)} - seen
            layer = sorted(after)
            seen |= after
            out += [("I" * (len(out[-1][0]) + 1), t) for t in layer]
        return out

    def moves(self, stack: int, role: str) -> list[tuple[int, str, int]]:
        """(cost, letters, stack) of the ways to take in a turn of this role.  An insertion before a deletion is left
        out: after it, it costs the same and has the lesser audit."""
        key = stack, role
        if key not in self._moves:
            best: dict = {}
            for inserted, before in self.filled(stack):
                steps = [(0, "K", t) for t in self.shift(before, role)]
                steps += [(REROLE, "R", t) for given in GIVEN for t in self.shift(before, given)]
                for cost, letter, top in steps:
                    step = INSERT * len(inserted) + cost, inserted + letter
                    best[top] = min(best.get(top, step), step)
            self._moves[key] = [(*step, top) for top, step in best.items()]
        return self._moves[key]

    def endings(self, stack: int) -> list[tuple[int, str]]:
        """(cost, letters) of the insertions that complete the conversation."""
        key = stack, None
        if key not in self._moves:
            self._moves[key] = [(INSERT * len(i), i) for i, t in self.filled(stack) if self._reduced(t)[1]]
        return self._moves[key]


class _Repair:
    """The cheapest ways through one conversation so far: per stack (cost, rank, earlier letters, last letters).

    No audit is the beginning of another after the same turns, as each ends with the letter of the last turn.  So the
    order of two audits never changes once they differ, and their ranks stand for them."""

    PIECE = 4096

    def __init__(self, parser: RoleParser):
        self.parser = parser
        self.tops = {parser.start: (0, 0, None, "")}
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first = self.last = self.role = None

    def read(self, turn: int | None, role: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if self.role is not None and self.role + role not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = role
        if fault:
            self.counts[fault] += 1
        ways = {top: (cost + DELETE, rank, "D", top) for top, (cost, rank, _, _) in self.tops.items()}
        if fault not in ("blank", "duplicate"):
            kept = TRUNCATED if fault else 0
            for top, (cost, rank, _, _) in self.tops.items():
                for more, letters, after in self.parser.moves(top, role):
                    way = (cost + more + kept, rank, letters, top)
                    if after not in ways or way < ways[after]:
                        ways[after] = way
        ranks = {key: i for i, key in enumerate(sorted({way[1:3] for way in ways.values()}))}
        tops = {}
        for after, (cost, rank, letters, top) in ways.items():
            _, _, earlier, recent = self.tops[top]
            if len(recent) > self.PIECE:
                earlier, recent = (earlier, recent), ""
            tops[after] = (cost, ranks[rank, letters], earlier, recent + letters)
        self.tops = tops

    def result(self) -> tuple:
        cost, _, letters, top = min((cost + more, rank, letters, top) for top, (cost, rank, _, _) in self.tops.items()
                                    for more, letters in self.parser.endings(top))
        _, _, earlier, recent = self.tops[top]
        parts = [recent + letters]
        while earlier:
            earlier, piece = earlier
            parts.append(piece)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.counts.values(), self.illegal, cost, "".join(reversed(parts)))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000, max_chars: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded length and text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= size or chars > max_chars:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _plain(turns: DataFrame) -> DataFrame:
    spaced = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), spaced("role"), spaced("text"))


def _fault(repeated: Column) -> Column:
    """The first fault of a turn: blank, duplicate (role and text occurred earlier) or truncated (no sentence end)."""
    end = F.substring(F.rtrim(F.col("text"), F.lit(_SPACE)), -1, 1)
    return (F.when(end == "", "blank").when(repeated, "duplicate").when(~end.isin(".", "!", "?"), "truncated"))


def repairs(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): the faults found and the cheapest repair.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns by their first fault; illegal counts
    neighbours whose roles may not follow each other; audit has one letter an edit (Keep, Rerole, Delete, Insert)."""
    same = Window.partitionBy("conv_id", "role", F.xxhash64("text"), F.crc32(F.encode("text", "utf-8"))).orderBy("turn")
    # All windows and sorts work on the rows of one conversation, so they share this one shuffle.
    marked = (_plain(turns).repartition("conv_id").withColumn("fault", _fault(F.row_number().over(same) > 1))
              .sortWithinPartitions("conv_id", "turn", "role", "text")
              .select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault"))
    schema = pa.schema([(n, pa.string() if n == "audit" else pa.int64())
                        for n in (c.split()[0] for c in _REPAIR.split(", "))])

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        parser, state, current = RoleParser(), None, None
        for conv_id, turn, role, fault in rows:
            if state is None or conv_id != current:
                if state is not None:
                    yield current, *state.result()
                state, current = _Repair(parser), conv_id
            state.read(turn, role, fault)
        if state is not None:
            yield current, *state.result()

    return marked.mapInArrow(lambda batches: _batches(repaired(_rows(batches)), schema), _REPAIR)


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The conversations after the repairs that :func:`repairs` found: conv_id, position (from 0), role, text.  The rows
    of a conversation lie in order in one partition."""
    audits = found.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                          F.lit("").alias("role"), F.col("audit").alias("text"))
    both = (_plain(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text").unionByName(audits)
            .repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")
            .select("conv_id", "kind", "role", "text"))
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, kind, role, text in rows:
            if kind == 0:
                audit, at, position, last = text, 0, 0, ""
            else:
                edit, at = audit[at], at + 1
                if edit == "K":
                    yield conv_id, position, role, text
                    position, last = position + 1, role[:1]
                elif edit == "R":
                    last = "a" if last == "u" else "u"
                    yield conv_id, position, GIVEN[last], text
                    position += 1
            # Insertions stand before the next turn, or at the end.
            while audit[at:at + 1] == "I":
                last, at = "a" if last == "u" else "u", at + 1
                yield conv_id, position, GIVEN[last], ""
                position += 1

    return both.mapInArrow(lambda batches: _batches(edited(_rows(batches)), schema),
                           "conv_id long, position long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of every conversation in ``conversations`` (conv_id), those without turns included, with the SHA-256
    of the repaired ``role:text`` lines."""
    schema = pa.schema([("id", pa.int64()), ("repaired_sha256", pa.string())])

    def digested(rows: Iterator[tuple]) -> Iterator[tuple]:
        digest, current = None, None
        for conv_id, position, role, text in rows:
            if position == 0:
                if digest is not None:
                    yield current, digest.hexdigest()
                digest, current = hashlib.sha256(), conv_id
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
        if digest is not None:
            yield current, digest.hexdigest()

    found = written(repairs(turns), "turn-repairs")
    digests = repaired_turns(turns, found).mapInArrow(
        lambda batches: _batches(digested(_rows(batches)), schema), "id long, repaired_sha256 string")
    names = [c.split()[0] for c in _REPAIR.split(", ")]
    asked = conversations.select(F.col("conv_id").cast("long").alias("asked")).distinct()
    joined = (asked.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
              .join(digests, F.col("asked").eqNullSafe(F.col("id")), "left"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in names[1:-1]]
    return joined.select(F.col("asked").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(_EMPTY)).alias("repaired_sha256"))
