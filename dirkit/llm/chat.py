"""Chat conversations as training text, with loss spans and attachments.

A turn's content is a list of typed parts.  :class:`PartVisitor` flattens them in order: text is
escaped, and images, audio and documents leave a placeholder, a reference to the attachment and
the number of tokens the placeholder expands to.  A formatted turn reads::

    <|im_start|>role
    content<|im_end|>

and a conversation's training text is its turns in order.  Control strings inside a text are
escaped by a backslash after ``<`` (one more if there are some already), so formatting is
reversible and no text can open or close a turn.

Defined cases: a null text or role counts as empty; a part of unknown type is an error.  Rows of
one conversation are ordered by turn (null first), then by role and formatted text, and repeated
rows are repeated turns.  Rows with a null ``conv_id`` form one conversation.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: A line end inside a role, which would end the role early.
_ROLE_BREAK = "<|nl|>"

#: The columns of one part: ``ref`` locates an attachment, ``units`` is its size in image tiles,
#: seconds of audio or document pages.
PART = "struct<type: string, text: string, ref: string, units: double>"
FORMATTED = ("conv_id long, turn long, role string, formatted string, loss_start long, loss_end long, "
             "attachments array<struct<kind: string, ref: string, at: long, tokens: long>>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor:
    """Flattens the parts of one turn into text, collecting attachments on the way."""

    #: Tokens that one unit of an attachment expands to.
    TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}

    def __init__(self, offset: int = 0):
        self.pieces: list[str] = []
        self.texts: list[str] = []
        self.length = offset
        self.attachments: list[dict] = []

    def _add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def visit(self, part) -> None:
        getattr(self, f"visit_{part['type']}")(part)

    def visit_text(self, part) -> None:
        self.texts.append(part["text"] or "")

    def end_text(self) -> None:
        """Add the text parts seen since the last attachment.  They are escaped as one, since a control string may be
        spread over several."""
        self._add(escape("".join(self.texts)))
        self.texts = []

    def _attachment(self, part) -> None:
        self.end_text()
        kind = part["type"]
        tokens = max(1, round((part["units"] or 1) * self.TOKENS_PER_UNIT[kind]))
        self.attachments.append({"kind": kind, "ref": part["ref"], "at": self.length, "tokens": tokens})
        self._add(f"<|{kind}|>")

    visit_image = visit_audio = visit_document = _attachment


def format_turn(role: str, parts) -> tuple[str, int, int, list[dict]]:
    """(formatted turn, start and end of its content, attachments)."""
    head = START + escape(role).replace("\n", _ROLE_BREAK) + "\n"
    visitor = PartVisitor(len(head))
    for part in parts:
        visitor.visit(part)
    visitor.end_text()
    return head + "".join(visitor.pieces) + END, len(head), visitor.length, visitor.attachments


def format_conversations(turns: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One formatted row per turn.  ``turns`` has conv_id, turn, role and either ``parts`` (an array of
    :data:`PART`) or a plain ``text``.  ``loss_start`` and ``loss_end`` bound the characters to learn
    from, and are equal for roles outside ``learn_from``."""
    if "parts" not in turns.columns:
        turns = turns.withColumn("parts", F.array(F.struct(F.lit("text").alias("type"), "text")))

    def layout(frames):
        for frame in frames:
            rows = []
            for conv_id, turn, role, parts in frame.itertuples(index=False, name=None):
                text, start, end, attachments = format_turn(role or "", () if parts is None else parts)
                rows.append((conv_id, turn, role or "", text, start, end if role in learn_from else start, attachments))
            yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "formatted", "loss_start", "loss_end",
                                              "attachments"]).astype({"conv_id": "Int64", "turn": "Int64"})

    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
                        "parts").mapInPandas(layout, FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """(role, content) of a formatted turn; attachments appear as their placeholders."""
    if not (formatted.startswith(START) and formatted.endswith(END)):
        raise ValueError(f"not a formatted turn: {formatted[:40]!r}")
    role, _, content = formatted[len(START):-len(END)].partition("\n")
    return unescape(role.replace(_ROLE_BREAK, "\n")), unescape(content)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted turns: conv_id, n_turns, turns_sha256 (of role and text,
    a line end after each), loss_chars and loss_sha256 (of the text to learn from) and formatted_chars.

    The turns of a conversation stream through its task in order; none is held, however many there are."""

    def digest(frames):
        conv, state = None, None

        def row():
            n, turns, chars, loss, size = state
            return conv, n, turns.hexdigest(), chars, loss.hexdigest(), size

        def frame_of(rows):
            return pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                               "formatted_chars"]).astype({"conv_id": "Int64"})

        for frame in frames:
            done = []
            ids = frame["conv_id"].astype(object).where(frame["conv_id"].notna(), None)
            for conv_id, text, start, end in zip(ids, frame["formatted"], frame["loss_start"], frame["loss_end"]):
                if state is None or conv_id != conv:
                    if state is not None:
                        done.append(row())
                    conv, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                learned = unescape(text[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{content}\n".encode("utf-8", "surrogatepass"))
                state[2] += len(learned)
                state[3].update(learned.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
            yield frame_of(done)
        if state is not None:
            yield frame_of([row()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
