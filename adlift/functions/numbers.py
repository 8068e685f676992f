"""Report number cells: ``"12,000"``, ``$4.00``, ``-$3.50``, ``1.25%``, ``N/A``.

The feed's rule is: remove commas, dollar and percent signs and all white
space, read the longest leading number, and use 0 when there is none (NaN,
empty text and NULL included). ``Infinity`` is read as infinity.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed before reading the number: ',', '$', '%', Unicode white
# space (the White_Space property) and the byte-order mark.
NUMBER_NOISE = r"[,$%\p{IsWhite_Space}\x{FEFF}]"
# Longest leading number: sign, then Infinity or digits with an optional
# fraction (or a bare fraction), then an optional exponent.
NUMBER_PREFIX = r"^[+-]?(?:Infinity|(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)"


def stripped_number_text(cell: Column) -> Column:
    return F.regexp_replace(F.coalesce(cell, F.lit("")), NUMBER_NOISE, "")


def number_prefix(cell: Column) -> Column:
    """The leading number text of the cleaned cell, or '' when there is none."""
    return F.regexp_extract(stripped_number_text(cell), NUMBER_PREFIX, 0)


def clean_number(cell: Column) -> Column:
    """The cell's value as a double, 0 when no number can be read."""
    prefix = number_prefix(cell)
    value = F.when(prefix != "", prefix.try_cast("double"))
    return F.coalesce(F.when(~F.isnan(value), value), F.lit(0.0))
