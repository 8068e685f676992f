"""Text expressions shared by the operators of this package.

White space is the ASCII set (space, tab to carriage return) and letter case is
the ASCII alphabet's. So results do not depend on a locale or a Unicode version.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CHARS = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"


def whole_text(name: str = "text") -> Column:
    """The text of a row; a missing text counts as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_version() -> Column:
    """A hash of the text. It tells rows apart that share a doc_id but not a text."""
    return F.xxhash64(whole_text()).alias("version")


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, all other letters left alone.

    ``lower`` does the same much faster when every character is ASCII.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """The words between white space, in order; none for a blank text."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression used inside a lambda is otherwise evaluated again for every
    element, which makes work on long texts quadratic.
    """
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine, first: Column) -> Column:
    """For each value of an array what ``combine`` makes of ``first`` and the values before it, and
    at the end the same over all: running sums with ``+``, running maxima with ``greatest``.

    An array can't grow in place, so appending one by one copies it each time. Pieces are
    combined first and then carried on from each other, which copies short arrays only.
    ``combine`` must be associative, and ``first`` must leave other values unchanged.
    """

    def grown(piece: Column, start: Column) -> Column:
        return F.aggregate(piece, F.array(start), lambda done, v: F.concat(done, F.array(combine(F.element_at(done, -1), v))))

    def carried(pieces: Column) -> Column:
        starts = grown(F.transform(pieces, lambda p: F.aggregate(p, first, lambda a, b: combine(a, b))), first)
        joined = lambda begin: F.flatten(F.transform(pieces, lambda p, k: F.slice(grown(p, begin[k]), F.lit(1), F.size(p))))
        return bind(starts, lambda begin: F.concat(joined(begin), F.array(F.element_at(begin, -1))))

    size = 256
    cut = lambda v: F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / size).cast("int")), lambda k: F.slice(v, k * size + 1, F.lit(size)))
    return bind(values, lambda v: F.when(F.size(v) == 0, F.array(first)).otherwise(bind(cut(v), carried)))
