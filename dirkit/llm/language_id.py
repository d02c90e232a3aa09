"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts counts which byte follows the last 0 to ``ORDER`` bytes.
A text's code length under a language is the number of bits an ideal coder with these counts
would need: a byte seen after the longest context costs by its count there, and one not seen
costs an escape and is looked up after the next shorter context, down to equal odds for all 256
bytes.  The language with the shortest code wins.  Statistics are frozen after training, so every
byte's cost can be tabulated once and whole texts are scored by array lookups.

Training uses a bounded sample of labelled texts: about ``TRAINING_TEXTS`` per language, chosen by a
hash of the text.  Prediction covers every text as a whole.

Defined cases: a text that is null or has no letter is ``und`` with a score of 0; without any labelled text
everything is ``und``.  Rows are judged on their own, and only the text is an input of a prediction.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dirkit.llm.words import buffers

#: Longest context, in bytes.
ORDER = 3
#: Expected number of training texts of each language that has more.
TRAINING_TEXTS = 300
UNDETERMINED = "und"
#: Bits per byte above which a text, or what it has of words made of letters only, is in none of the languages.
FOREIGN_BITS = 6.5

_LETTER = re.compile(r"[^\W\d_]")
_WORD = re.compile(r"\b[^\W\d_]+\b")


def _codes(data: np.ndarray, size: int) -> np.ndarray:
    """Each ``size`` successive bytes as one number."""
    out = np.zeros(max(0, len(data) - size + 1), np.uint32)
    for i in range(size):
        out = (out << np.uint32(8)) | data[i:len(out) + i]
    return out


class ContextModel:
    """Costs in bits of every byte after every context, for all languages at once."""

    def __init__(self, texts: dict[str, list[str]], order: int = ORDER):
        self.languages, self.order = sorted(texts), order
        data = [[np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8) for t in texts[lang]]
                for lang in self.languages]
        self.costs: list[tuple[np.ndarray, np.ndarray]] = []
        self.escapes: list[tuple[np.ndarray, np.ndarray]] = []
        for k in range(order + 1):
            self._add_order(k, [np.concatenate([_codes(d, k + 1) for d in texts] or [np.zeros(0, np.uint32)])
                                for texts in data])

    def _add_order(self, k: int, codes: list[np.ndarray]) -> None:
        counted = [np.unique(c, return_counts=True) for c in codes]
        grams = np.unique(np.concatenate([np.zeros(0, np.uint32), *(g for g, _ in counted)]))
        contexts = np.unique(grams >> np.uint32(8))
        escapes = np.zeros((len(contexts), len(codes)), np.float32)
        cost = np.empty((len(grams), len(codes)), np.float32)
        shorter = self._lower(grams, k)
        for lang, (seen, n) in enumerate(counted):
            at = np.searchsorted(contexts, seen >> np.uint32(8))
            total = np.bincount(at, n, len(contexts))
            kinds = np.bincount(at, minlength=len(contexts))
            known = kinds > 0
            escapes[known, lang] = np.log2((total + kinds)[known] / kinds[known])
            cost[:, lang] = shorter[:, lang] + escapes[np.searchsorted(contexts, grams >> np.uint32(8)), lang]
            cost[np.searchsorted(grams, seen), lang] = np.log2((total + kinds)[at] / n)
        self.costs.append((grams, cost))
        self.escapes.append((contexts, escapes))

    def _lower(self, codes: np.ndarray, k: int) -> np.ndarray:
        if not k:
            return np.full((len(codes), len(self.languages)), 8, np.float32)
        return self.bits(codes & np.uint32((1 << 8 * k) - 1), k - 1)

    def bits(self, codes: np.ndarray, k: int) -> np.ndarray:
        """The cost of the last byte of each code after the ``k`` bytes before it."""
        grams, cost = self.costs[k]
        if not len(grams):
            return self._lower(codes, k)
        at = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
        out = cost[at]
        new = np.flatnonzero(grams[at] != codes)
        if len(new):
            contexts, escapes = self.escapes[k]
            before = codes[new] >> np.uint32(8)
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            out[new] = self._lower(codes[new], k) + escapes[at] * (contexts[at] == before)[:, None]
        return out

    def code_lengths(self, raw: list[bytes]) -> np.ndarray:
        """Bits of each text under each language."""
        data = np.frombuffer(b"".join(raw), np.uint8)
        sizes = np.array([len(r) for r in raw])
        starts = np.cumsum(sizes) - sizes
        total = np.zeros((len(raw), len(self.languages)))
        for k in range(self.order):  # the first bytes have shorter contexts
            some = np.flatnonzero(sizes > k)
            if len(some):
                total[some] += self.bits(_codes(data, k + 1)[starts[some]], k)
        some = np.flatnonzero(sizes > self.order)
        if len(some):
            cost = self.bits(_codes(data, self.order + 1), self.order)
            bounds = np.stack([starts[some], starts[some] + sizes[some] - self.order], 1).ravel()
            padded = np.concatenate([cost, np.zeros((1, cost.shape[1]), cost.dtype)])
            total[some] += np.add.reduceat(padded, bounds, axis=0, dtype=np.float64)[::2]
        return total


def train(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> ContextModel:
    """A model of the languages in ``labelled`` (text, lang), from a bounded sample of its texts."""
    known = labelled.where("text is not null and lang is not null").select("lang", "text")
    # Texts are drawn by their hash, so copies are one draw and count once.
    different = known.select("lang", F.xxhash64("text").alias("h")).distinct()
    counts = {r["lang"]: r["n"] for r in different.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, texts_per_language / n).otherwise(share)
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)
    texts: dict[str, list[str]] = {lang: [] for lang in counts}
    for row in known.where(drawn).distinct().collect():
        texts[row["lang"]].append(row["text"])
    return ContextModel({lang: sorted(found) for lang, found in texts.items() if found})


def _judge(model: ContextModel, texts: list) -> tuple[list[str], list[float], list[float]]:
    """Language, score and bits per byte of each text."""
    names, scores, rates = [], [], []
    for first, raw in buffers(texts):
        bits = model.code_lengths(raw) if model.languages else np.zeros((len(raw), 1))
        best = bits.min(axis=1)
        odds = 1 / np.exp2(np.maximum(best[:, None] - bits, -1000)).sum(axis=1)
        for i, at in enumerate(bits.argmin(axis=1)):
            text = texts[first + i]
            # The pattern also takes numbers such as ² and ½.
            letters = bool(model.languages and text and any(m[0].isalpha() for m in _LETTER.finditer(text)))
            names.append(model.languages[at] if letters else UNDETERMINED)
            scores.append(float(odds[i]) if letters else 0.0)
            rates.append(float(best[i]) / max(1, len(raw[i])))
    return names, scores, rates


def predict_language(text: str, model: ContextModel) -> Column:
    """The prediction for a text column: struct<lang_pred, score, bits_per_byte>.  The score is the probability of
    the language among those learned."""

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("lang_pred", "score", "bits_per_byte"), _judge(model, texts.tolist()))))

    return predict(F.col(text).cast("string"))


def keep_known_languages(documents: DataFrame, model: ContextModel) -> DataFrame:
    """The documents in a language of the model: those with a letter whose code is not about as long as the text.
    Numbers and codes in a short text are no sign of another language, so a text with a long code is measured again
    by its words of letters only."""

    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        names, _, rates = _judge(model, texts.tolist())
        keep = [n != UNDETERMINED and r <= FOREIGN_BITS for n, r in zip(names, rates)]
        again = [i for i, n in enumerate(names) if n != UNDETERMINED and not keep[i]]
        names, _, rates = _judge(model, [" ".join(_WORD.findall(texts.iloc[i])) for i in again])
        for i, name, rate in zip(again, names, rates):
            keep[i] = name != UNDETERMINED and rate <= FOREIGN_BITS
        return pd.Series(keep, dtype=bool)

    return documents.where(known(F.col("text").cast("string")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document.  A third of the documents, drawn by a checksum of their id, is
    held out: the model learns from the others alone, so accuracy can be measured on the held-out ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = documents.select("doc_id", held_out.alias("held_out"), "lang", "text")
    model = train(documents.where(~F.col("held_out")))
    return documents.select("doc_id", "held_out", predict_language("text", model).alias("found")).select(
        "doc_id", "held_out", "found.*")
