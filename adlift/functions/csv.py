"""Quoted CSV fields (RFC 4180) as regular expressions over a record's text.

A record is the text of one CSV record: one line, or several lines joined with
LF when a quoted field holds a line break. A field is either quoted, with
doubled quotes as escapes and white space allowed around the quotes, or
unquoted, holding no comma and no quote. Cells are trimmed of white space
outside quotes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlift.functions.text import WHITE_SPACE, unicode_trim

_WS = f"[{WHITE_SPACE}]"
QUOTED_FIELD = f'{_WS}*+"(?:[^"]|"")*+"{_WS}*+'
UNQUOTED_FIELD = '[^,"]*+'
FIELD = f"(?:{QUOTED_FIELD}|{UNQUOTED_FIELD})"
# A record is one field, then any number of comma-separated fields.
RECORD = rf"\A{FIELD}(?:,{FIELD})*+\z"
# Applied to ',' + record: each match is a separator and the field after it.
SEPARATED_FIELD = f",({FIELD})"


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def is_blank(line: Column) -> Column:
    """An empty or all-white-space line, which yields no record."""
    return F.length(unicode_trim(line)) == 0


def is_well_formed(record: Column) -> Column:
    """False when a quoted field is never closed or a quote sits in an unquoted field."""
    return (F.instr(record, '"') == 0) | record.rlike(RECORD)


def record_cells(record: Column) -> Column:
    """The trimmed cells of a well-formed record, quotes removed and unescaped.

    A record without quotes is split on commas directly; only quoted records
    go through the field pattern.
    """
    plain = F.transform(F.split(record, ",", -1), unicode_trim)
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(SEPARATED_FIELD), 1)
    return F.when(F.instr(record, '"') == 0, plain).otherwise(F.transform(raw, _cell_value))


def _cell_value(field: Column) -> Column:
    t = unicode_trim(field)
    inner = t.substr(F.lit(2), F.length(t) - 2)
    return F.when(t.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(t)
