"""Text column expressions: regex matches, keyword search and tokenising.

Everything here builds JVM-side column expressions, so it runs inside
whole-stage code generation and works unchanged on streams.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_text(c) -> Column:
    """Upper-case by the Unicode default rules, independent of locale."""
    return F.upper(_col(c))


def has_match(c, pattern: str) -> Column:
    """True when the text contains at least one match of ``pattern``; null stays null."""
    return _col(c).rlike(pattern)


def first_match(c, pattern: str) -> Column:
    """The leftmost match of ``pattern`` in the text ('' when there is none)."""
    return F.regexp_extract(_col(c), pattern, 0)


def replace_matches(c, pattern: str, replacement: str) -> Column:
    """Replace every non-overlapping match, scanned left to right.

    The replacement is literal text: ``$`` and ``\\`` carry no group references.
    """
    literal = replacement.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(_col(c), pattern, literal)


def keyword_alternation(keywords: Sequence[str]) -> str | None:
    """One regex matching any lower-cased keyword literally, in list order.

    Returns None for an empty list, which matches nothing.
    """
    words = [k.lower() for k in keywords]
    if not words:
        return None
    return "|".join(re.escape(w) for w in words)


def keyword_hit(c, keywords: Sequence[str]) -> Column:
    """The keyword occurrence starting leftmost in the text, '' when none.

    Alternatives are tried in list order at each position, so among keywords
    starting at the same place the one listed first wins.
    """
    pattern = keyword_alternation(keywords)
    if pattern is None:
        return F.lit("")
    return F.regexp_extract(_col(c), pattern, 0)


def contains_any(c, keywords: Sequence[str]) -> Column:
    """True when the text holds any lower-cased keyword as a plain substring."""
    words = [k.lower() for k in keywords]
    if not words:
        return F.lit(False)
    cond = None
    for w in words:
        test = _col(c).contains(w)
        cond = test if cond is None else (cond | test)
    return cond


def split_keep_empty(c, separators: str = "[ ,]") -> Column:
    """Split at every separator, keeping leading, inner and trailing empty tokens."""
    return F.split(_col(c), separators, -1)


def split_on_spaces(c) -> Column:
    """Split on the single space character the way line tokenisers do.

    Empty tokens between spaces are kept as '', trailing empty tokens are
    dropped, and an empty text gives one '' token. Null stays null.
    """
    text = _col(c)
    trimmed = F.regexp_replace(text, r" +\z", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def piece(arr: Column, index: int) -> Column:
    """1-based element of an array, null when the array is too short."""
    return F.get(arr, F.lit(index - 1))
