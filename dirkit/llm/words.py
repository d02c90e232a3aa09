"""Words and shingles of whole texts as arrays of 64-bit hashes.

Many operators compare documents by their words.  Hashing every word in Python
would cost microseconds per word; here a batch of texts is joined into one byte
buffer and every word hash comes from one prefix sum over that buffer
(a polynomial hash modulo 2**64 with an invertible base), so the cost per byte
is a few array operations.

Texts are UTF-8 bytes.  A-Z count as a-z, and a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

#: Bytes joined into one buffer at a time; a longer text gets a buffer of its own.
BUFFER_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit constants that depend on ``seed`` alone."""
    return mix(np.arange(1, n + 1, dtype=_U) + _U(seed << 32)) | _U(1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([np.ones(1, _U), np.cumprod(np.full(size, b, _U))])
                 for b in (_BASE, inverse))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, ``size`` or more."""
    return _powers(max(BUFFER_BYTES, 1 << size.bit_length()) + 1)


def byte_codes(fold_case: bool) -> np.ndarray:
    """The 64-bit code of each byte value; with ``fold_case`` A-Z get those of a-z."""
    codes = mix(np.arange(1, 257, dtype=_U))
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def _table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)])


#: Words are runs of anything but the ASCII white space 0x20 and 0x09-0x0D.
SPACED = _table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words are runs of ASCII letters and digits and of non-ASCII characters.
ALNUM = _table(lambda b: b >= 0x80 or chr(b).isalnum())

_FOLDED = byte_codes(True)


def buffers(texts: Sequence[str | None], size: int = BUFFER_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 bytes in groups of about ``size`` bytes, each with the
    position of its first text."""
    group, held, first = [], 0, 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if group and held + len(raw) > size:
            yield first, group
            group, held, first = [], 0, i
        group.append(raw)
        held += len(raw) + 1
    if group:
        yield first, group


def hash_words(raw: list[bytes], is_word: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word of the texts in order, bounds): the words of text ``i``
    are ``hashes[bounds[i]:bounds[i + 1]]``."""
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    inside = is_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = powers(len(data))
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(_FOLDED[data] * power[:len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    text_starts = np.concatenate([[0], np.cumsum([len(r) + 1 for r in raw])])
    return hashes, np.searchsorted(starts, text_starts)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of the distinct ``k``-word shingles of one text, sorted.  A text of
    fewer words has its whole sequence as the only one, and one without words none."""
    if not len(words):
        return words
    k = min(k, len(words))
    out = np.full(len(words) - k + 1, k, _U)
    for j, m in enumerate(multipliers(k, 7)):
        out += words[j:len(words) - k + 1 + j] * m
    return np.unique(mix(out))
