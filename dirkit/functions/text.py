"""Column expressions for directory text: trimming, display casing, titles,
search text and LIKE terms.

Everything here is a built-in Spark expression (regex, ``transform`` over a
split array), so it runs inside the JVM and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode character classes: ``\s`` then matches every Unicode
# white-space character (tabs, newlines, no-break spaces), not only ASCII.
_LEADING_TRAILING_WS = r"(?U)^\s+|\s+$"
_WS_RUN = r"(?U)\s+"

#: Default image of a listing that has none.
DEFAULT_LISTING_IMAGE = "assets/img/gallery/list1.png"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` strips spaces only)."""
    return F.regexp_replace(col_or_name(c), _LEADING_TRAILING_WS, "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed value, NULL when it is NULL or only white space."""
    t = trim_ws(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def words(c: Column | str) -> Column:
    """Array of the white-space separated words of a value; empty for NULL or blank."""
    t = trim_ws(F.coalesce(col_or_name(c), F.lit("")))
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, _WS_RUN))


def _cap(w: Column) -> Column:
    """First character upper-cased, the rest lower-cased."""
    return F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))


def listing_name(c: Column | str) -> Column:
    """Display casing used on listing pages.

    Words are re-joined with single spaces.  A word of two or more upper-case
    letters A-Z (an acronym such as ``HVAC``) is kept; every other word gets its
    first character upper-cased and the rest lower-cased, so ``B2B`` becomes
    ``B2b``.  NULL or blank gives ''.
    """
    return F.array_join(
        F.transform(words(c), lambda w: F.when(w.rlike("^[A-Z]{2,}$"), w).otherwise(_cap(w))),
        " ")


def import_name(c: Column | str) -> Column:
    """Display casing used for imported providers and their placeholder titles.

    A word whose cased letters are all upper case (at least one) is kept, as is
    an all-lower-case word of at most three characters (``of``, ``and``); every
    other word gets its first character upper-cased and the rest lower-cased.
    """
    def fmt(w: Column) -> Column:
        is_upper = (F.upper(w) == w) & (F.lower(w) != w)
        is_lower = (F.lower(w) == w) & (F.upper(w) != w)
        return F.when(is_upper | (is_lower & (F.char_length(w) <= 3)), w).otherwise(_cap(w))
    return F.array_join(F.transform(words(c), fmt), " ")


def import_title(title: Column | str, provider_name: Column | str) -> Column:
    """Title of an imported provider's service.

    The trimmed title loses a trailing ``placeholder`` or ``placeholder
    service`` (any case) and is display-cased in import style; if nothing is
    left the provider's name is used, then ``Imported Provider``.
    """
    stripped = trim_ws(F.regexp_replace(
        trim_ws(col_or_name(title)), r"(?iU)\s+(placeholder|placeholder service)\s*$", ""))
    from_title = import_name(stripped)
    from_name = import_name(provider_name)
    return (F.when(F.coalesce(from_title, F.lit("")) != "", from_title)
            .when(F.coalesce(from_name, F.lit("")) != "", from_name)
            .otherwise(F.lit("Imported Provider")))


def card_title(title: Column | str) -> Column:
    """Title shown on a listing card: a trailing ``placeholder service`` (with
    an optional dot, any case) is removed; an empty result becomes ``Service``."""
    cleaned = trim_ws(F.regexp_replace(
        trim_ws(col_or_name(title)), r"(?iU)\s+placeholder\s+service\.?$", ""))
    return F.when(F.coalesce(cleaned, F.lit("")) == "", F.lit("Service")).otherwise(cleaned)


def short_description(c: Column | str, limit: int = 75) -> Column:
    """Card description: 'Service available' for NULL or empty text; the trimmed
    text when it fits in ``limit`` characters; else its first ``limit``
    characters cut at the last space among them (when past the first
    character) followed by '...'."""
    raw = col_or_name(c)
    t = trim_ws(raw)
    head = F.substring(t, 1, limit)
    from_end = F.instr(F.reverse(head), " ")
    last_space = F.when(from_end > 0, F.char_length(head) - from_end).otherwise(F.lit(-1))
    cut = F.when(last_space > 0, F.substring(head, F.lit(1), last_space)).otherwise(head)
    return (F.when(raw.isNull() | (raw == ""), F.lit("Service available"))
            .when(F.char_length(t) <= limit, t)
            .otherwise(F.concat(cut, F.lit("..."))))


def normalize_search(c: Column | str) -> Column:
    """Browser search normalization: Unicode lower case, every run of characters
    other than a-z and 0-9 becomes one space, then trimmed.  The result holds
    only a-z, 0-9 and single inner spaces, so normalizing again changes nothing."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(col_or_name(c), F.lit(""))),
                                   "[^a-z0-9]+", " "))


def joined_text(*cols: Column | str) -> Column:
    """Values joined with single spaces, NULL taken as ''."""
    return F.concat_ws(" ", *[F.coalesce(col_or_name(c), F.lit("")) for c in cols])


def like_contains(text: Column, term: str) -> Column:
    """``text`` contains ``term`` case-insensitively, where ``%`` in the term
    matches any run of characters and ``_`` any one character; everything else,
    backslash included, is literal.  Both sides are lower-cased by Spark so the
    same Unicode case rules apply to text and term."""
    pattern = "%" + term.replace("\\", "\\\\") + "%"
    return F.like(F.lower(text), F.lower(F.lit(pattern)))


def query_terms(query: str | None) -> list[str]:
    """Whitespace-separated terms of a free-text query; empty for NULL or blank."""
    return [t for t in (query or "").split() if t]
