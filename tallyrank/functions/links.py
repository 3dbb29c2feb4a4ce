"""Column expressions that parse adjacency lines ``SRC: DST DST ...``.

A line is valid when, with trailing spaces removed, it is non-empty and splits at
single spaces into non-empty fields; the first field with every ``:`` removed is
the source page and every later field is a target page. Page ids are integers
with an optional sign and ASCII digits that fit in 64 bits; leading zeros are
allowed, so ``1:2 3`` is page 12 linking to page 3 and ``5:`` is page 5 with no
targets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# A target field is not an integer when, in the text after the first field, some
# character is not a digit, sign or space; a sign follows a digit or sign; or a
# sign stands alone. These flat patterns avoid repeated groups, which make Java's
# regex engine recurse once per field and overflow on lines with thousands of targets.
_BAD_TARGET = r"[^0-9+\- ]|[0-9+\-][+\-]|[+\-](?: |\z)"
# Only a run of 19 or more digits can leave the 64-bit range.
_LONG_DIGIT_RUN = r"[0-9]{19}"

REASONS = ("null", "blank", "empty_field", "bad_source", "bad_target")


def is_int64_text(text: Column) -> Column:
    """True when ``text`` is an optional sign and ASCII digits within signed 64 bits."""
    return text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull()


def trimmed_line(line: Column) -> Column:
    """The line without trailing U+0020 spaces (tabs, CR and other whitespace stay)."""
    return F.rtrim(line)




def _source_of_trimmed(t: Column) -> Column:
    return F.replace(F.substring_index(t, " ", 1), F.lit(":"), F.lit(""))


def _has_null(values: Column) -> Column:
    """True when the (non-empty) array holds a null; nulls sort first."""
    return F.element_at(F.sort_array(values, asc=True), 1).isNull()


def reject_reason(line: Column, trimmed: Column | None = None, fields: Column | None = None) -> Column:
    """Why a line is not a valid adjacency line, or null when it is valid.

    The first reason that applies: ``null``, ``blank``, ``empty_field``,
    ``bad_source``, ``bad_target``. ``trimmed`` and ``fields`` may be passed as
    columns computed once upstream, so that the line is split only once.
    """
    t = trimmed_line(line) if trimmed is None else trimmed
    f = F.split(t, " ", -1) if fields is None else fields
    src = _source_of_trimmed(t)
    rest = F.try_element_at(F.split(t, " ", 2), F.lit(2))
    targets_shape = rest.isNull() | ~rest.rlike(_BAD_TARGET)
    targets = F.slice(f, 2, F.size(f) - 1)
    targets_in_range = ~t.rlike(_LONG_DIGIT_RUN) | (F.size(targets) == 0) | ~_has_null(
        targets.try_cast("array<bigint>")
    )
    return (
        F.when(line.isNull(), F.lit("null"))
        .when(t == "", F.lit("blank"))
        .when(t.rlike(r"\A | {2}"), F.lit("empty_field"))
        .when(~is_int64_text(src), F.lit("bad_source"))
        .when(~(targets_shape & targets_in_range), F.lit("bad_target"))
    )


def _plain_shape(t: Column) -> Column:
    """True for the common shape: digits and ``:`` in the first field, digits in the
    others, single spaces between, no field of 19 or more digits.

    Checked with character mapping and substring search on the UTF-8 bytes; only
    the digit-run test is a regular expression. Lines that fail it are not
    necessarily invalid; they get the full check.
    """
    src = _source_of_trimmed(t)
    after_first = F.substring(t, F.length(F.substring_index(t, " ", 1)) + 2, 2**31 - 1)
    return (
        (F.translate(t, "0123456789: ", "") == "")
        & ~t.startswith(" ")
        & (F.instr(t, "  ") == 0)
        & (F.instr(after_first, ":") == 0)
        & F.length(src).between(1, 18)  # removing ":" may have joined two runs of digits
        & ~t.rlike(_LONG_DIGIT_RUN)
    )


def is_valid(line: Column, trimmed: Column | None = None, fields: Column | None = None) -> Column:
    """True for a valid line; cheap string tests decide for nearly all lines."""
    trimmed = trimmed_line(line) if trimmed is None else trimmed
    return (
        F.when(line.isNull() | (trimmed == ""), F.lit(False))
        .when(_plain_shape(trimmed), F.lit(True))
        .otherwise(reject_reason(line, trimmed, fields).isNull())
    )


def source_of(fields: Column) -> Column:
    """Source page id from the fields of a valid line."""
    return F.replace(F.element_at(fields, 1), F.lit(":"), F.lit("")).cast("bigint")


def targets_of(fields: Column) -> Column:
    """Target page ids from the fields of a valid line, in order, repeats kept."""
    return F.slice(fields, 2, F.size(fields) - 1).cast("array<bigint>")

