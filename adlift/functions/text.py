"""Text and time expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), as a Java regex class.
WHITE_SPACE = r"\p{IsWhite_Space}"
# The same characters as text: tab, LF, VT, FF, CR, space, NEL, no-break space,
# ogham space, U+2000 to U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def unicode_trim(col: Column) -> Column:
    """Trims leading and trailing Unicode white space; NULL stays NULL.

    Plain ``trim`` removes only the ASCII space; ``btrim`` with the set of
    white-space characters strips all of them without a regular expression.
    """
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def ends_with_any_case(col: Column, *suffixes: str) -> Column:
    """True when the text ends with one of the suffixes, ignoring letter case."""
    lowered = F.lower(col)
    cond = F.lit(False)
    for suffix in suffixes:
        cond = cond | lowered.endswith(suffix.lower())
    return F.coalesce(cond, F.lit(False))


def contains_text(col: Column, needle: str) -> Column:
    return F.instr(col, needle) > 0
