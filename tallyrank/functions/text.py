"""Column expressions that split title lines into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that separate the words of a title: space, tab and
# , ; . ? ! - : @ [ ] ( ) { } _ * /
STANDARD_DELIMITERS = " \t,;.?!-:@[](){}_*/"


def char_class(chars: str) -> str:
    """A Java-regex character class matching any one of ``chars``.

    Every character is written as ``\\x{hex}`` so that ``]``, ``-``, ``^``, ``\\``
    and control characters need no special casing.
    """
    if not chars:
        raise ValueError("a delimiter set needs at least one character")
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in sorted(set(chars))) + "]"


_REGEX_META = set(".$|()[]{}^?*+\\-")


def split_title(line: Column, chars: str = STANDARD_DELIMITERS) -> Column:
    """Split a title at every delimiter, with the piece rules of Java's ``String.split``.

    Leading and inner empty pieces stay, trailing empty pieces are dropped: an
    empty line gives one empty piece, a line made only of delimiters gives none.
    A null line gives null (and so no pieces once exploded).

    Every delimiter is first mapped to one of them with ``translate``, so the
    trailing strip is a plain ``rtrim`` and the split is on one literal
    character, which Java splits without a regular-expression engine.
    """
    if not chars:
        raise ValueError("a delimiter set needs at least one character")
    distinct = sorted(set(chars))
    one = " " if " " in distinct else distinct[0]
    others = "".join(c for c in distinct if c != one)
    unified = F.translate(line, others, one * len(others)) if others else line
    stripped = F.rtrim(unified, F.lit(one)) if one != " " else F.rtrim(unified)
    pattern = ("\\" + one) if one in _REGEX_META else one
    return (
        F.when((stripped == "") & (line != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def lower_word(word: Column) -> Column:
    """Locale-independent full Unicode lowercasing (final sigma, dotted capital I)."""
    return F.lower(word)


def only_delimiters(line: Column, chars: str = STANDARD_DELIMITERS) -> Column:
    """True for a non-empty line made of delimiters only."""
    return (line != "") & line.rlike("\\A" + char_class(chars) + "+\\z")
