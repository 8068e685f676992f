"""The variant tag in ``debug``: ``prefix / test name / weight / label``.

The test key is the text before the last ``/`` and the label the text after
it, both trimmed of white space. Without a ``/`` the key is NULL; when the
tag ends with ``/`` both are NULL. The weight stays part of the key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlift.functions.text import unicode_trim


def _raw_label(debug: Column) -> Column:
    """Text after the last '/', or the whole tag without one."""
    return F.substring_index(debug, "/", -1)


def variant_label(debug: Column) -> Column:
    """Trimmed text after the last '/'; NULL when the tag ends with '/'."""
    raw = _raw_label(debug)
    return unicode_trim(F.when(raw != "", raw))


def test_key(debug: Column) -> Column:
    """Trimmed text before the last '/'; NULL without a '/' or when the tag ends
    with '/'."""
    raw = _raw_label(debug)
    key = F.substring(debug, F.lit(1), F.length(debug) - F.length(raw) - 1)
    ok = (F.instr(debug, "/") > 0) & (raw != "")
    return unicode_trim(F.when(ok, key))
