"""Parsing report CSV files with varying headers, all files in one plan.

A report file is UTF-8 text: up to a few preamble lines, a header line and
records. Files are numbered into lines, the header is found per file, lines
are grouped into CSV records (a quoted field may hold a line break), and the
eleven fact fields are bound to each file's own columns.

Per-file facts (header, quote parity, bindings) are small tables with one row
per file; they are joined back to the lines and records, which adaptive
execution turns into broadcast joins once it has measured them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adlift.functions.csv import is_blank, is_well_formed, quote_count, record_cells
from adlift.functions.text import contains_text, unicode_trim
from adlift.schemas import FIELD_ALIASES, HEADER_SCAN_LINES, REPORT_FIELDS


def split_report_lines(blocks: DataFrame) -> DataFrame:
    """(file_id, block_no, line_no, line): the UTF-8 text (invalid bytes as U+FFFD) split at
    LF, a CR just before an LF removed; empty lines and the piece after a final LF
    included. ``blocks`` hold whole lines, so each is split by itself."""
    text = F.make_valid_utf8(F.col("csv").cast("string"))
    lines = blocks.select("file_id", "block_no", "first_line_no", F.posexplode(F.split(text, r"\r?\n", -1)).alias("at", "line"))
    return lines.select("file_id", "block_no", (F.col("first_line_no") + F.col("at")).alias("line_no"), "line")


def header_info(lines: DataFrame, scan: int = HEADER_SCAN_LINES) -> DataFrame:
    """Per file, in one aggregation: the header line, where records start, and
    whether the quotes from there on are balanced.

    found: a line among the first ``scan`` contains 'debug' and 'imp' in any
    case; otherwise the first non-empty line is the header. Records start at
    the header line, or at line 0 when none is found. Odd quote counts before
    the start are known from the first ``scan`` lines, so the parity from the
    start on needs no second pass.
    """
    low = F.lower(F.col("line"))
    candidate = (F.col("line_no") < scan) & contains_text(low, "debug") & contains_text(low, "imp")
    odd = (quote_count(F.col("line")) % 2).cast("long")
    agg = lines.groupBy("file_id").agg(
        F.min(F.when(candidate, F.struct("line_no", "line"))).alias("_found"),
        F.min(F.when(F.length("line") > 0, F.struct("line_no", "line"))).alias("_first"),
        F.sum(odd).alias("_odd_lines"),
        F.collect_list(F.when((F.col("line_no") < scan) & (odd == 1), F.col("line_no"))).alias("_early_odd"),
    )
    found = F.col("_found").isNotNull()
    start = F.when(found, F.col("_found.line_no")).otherwise(F.lit(0).cast("long"))
    odd_before = F.size(F.filter(F.col("_early_odd"), lambda n: n < start))
    odd_from_start = F.col("_odd_lines") - odd_before
    return agg.select(
        "file_id",
        found.alias("found"),
        F.when(found, F.col("_found.line_no")).otherwise(F.col("_first.line_no")).alias("header_line_no"),
        F.when(found, F.col("_found.line")).otherwise(F.col("_first.line")).alias("header"),
        start.alias("start_line_no"),
        (odd_from_start > 0).alias("multiline"),
        (odd_from_start % 2 == 1).alias("unclosed_quote"),
    )


def locate_header(info: DataFrame) -> DataFrame:
    return info.select("file_id", "found", "header_line_no", "header")


def record_texts(lines: DataFrame, info: DataFrame) -> DataFrame:
    """(file_id, line_no, record) from each file's start line on; empty lines and lines of
    white space yield no record. Files with an unclosed quote yield nothing.

    Only files with an odd-quote line after the start need the running quote parity of their
    lines; the others map each line to one record without any shuffle.
    """
    body = lines.join(
        info.filter(~F.col("unclosed_quote")).select("file_id", "start_line_no", "multiline"), "file_id"
    ).filter(F.col("line_no") >= F.col("start_line_no"))
    simple = body.filter(~F.col("multiline") & ~is_blank(F.col("line"))).select(
        "file_id", "line_no", F.col("line").alias("record")
    )
    multi = body.filter(F.col("multiline")).select("file_id", "block_no", "line_no", "line")
    return simple.unionByName(_joined_records(multi))


def _joined_records(lines: DataFrame) -> DataFrame:
    """Records of files whose quoted fields hold line breaks, their lines joined with LF.

    Each block counts its own quotes. Sums over the blocks before it, one row each, tell
    whether it starts inside a quoted field and in which line that record began, so all
    blocks of a file are worked on at once.
    """
    odd = (quote_count(F.col("line")) % 2).cast("long")
    earlier_blocks = Window.partitionBy("file_id").orderBy("block_no").rowsBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy("file_id", "block_no").orderBy("line_no")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    quotes = lines.groupBy("file_id", "block_no").agg(F.sum(odd).alias("_odd")).select(
        "file_id", "block_no", F.coalesce(F.sum("_odd").over(earlier_blocks), F.lit(0)).alias("_odd_before"))
    is_open = (F.col("_odd_before") + F.coalesce(F.sum(odd).over(before), F.lit(0))) % 2 == 1
    marked = lines.join(quotes, ["file_id", "block_no"]).withColumn("_open", is_open).filter(
        F.col("_open") | ~is_blank(F.col("line")))
    start = F.when(~F.col("_open"), F.col("line_no"))
    begun = marked.groupBy("file_id", "block_no").agg(F.max(start).alias("_last")).select(
        "file_id", "block_no", F.max("_last").over(earlier_blocks).alias("_begun"))
    own = F.max(start).over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    records = marked.withColumn("_own", own).join(begun, ["file_id", "block_no"]).groupBy(
        "file_id", F.coalesce("_own", "_begun").alias("line_no")
    ).agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    return records.select(
        "file_id", "line_no", F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("record")
    )


def parsed_records(records: DataFrame) -> DataFrame:
    """Adds ``well_formed`` and the trimmed ``cells`` of each record."""
    ok = is_well_formed(F.col("record"))
    return records.select("file_id", "line_no", ok.alias("well_formed"),
                          F.when(ok, record_cells(F.col("record"))).alias("cells"))


def file_layout(parsed: DataFrame, info: DataFrame) -> DataFrame:
    """Per file: whether its CSV is broken, its header record's cells, record count.

    A file with an unclosed quote has no records, but a header line that is well
    formed in itself still gives its names.
    """
    header_cells = F.when(F.col("unclosed_quote") & is_well_formed(F.col("header")), record_cells(F.col("header")))
    per_file = parsed.groupBy("file_id").agg(
        F.count_if(~F.col("well_formed")).alias("_bad"),
        F.min(F.struct("line_no", "cells")).alias("_head"),
        F.count(F.lit(1)).alias("_records"),
    )
    return info.join(per_file, "file_id", "left").select(
        "file_id", "found", "header_line_no", "header",
        (F.col("unclosed_quote") | (F.coalesce(F.col("_bad"), F.lit(0)) > 0)).alias("csv_error"),
        F.col("_head.line_no").alias("header_record_line_no"),
        F.coalesce(F.col("_head.cells"), header_cells).alias("names"),
        F.greatest(F.coalesce(F.col("_records"), F.lit(0)) - 1, F.lit(0)).alias("total_rows"),
    )


def parse_report_records(parsed: DataFrame, layout: DataFrame) -> DataFrame:
    """Records after the header record of files whose CSV is well formed."""
    good = layout.filter(~F.col("csv_error")).select("file_id", "header_record_line_no")
    return parsed.join(good, "file_id").filter(F.col("line_no") > F.col("header_record_line_no")).select(
        "file_id", "line_no", "cells"
    )


def _any_contains(text: Column, needles) -> Column:
    return reduce(lambda a, b: a | b, [F.instr(text, n) > 0 for n in needles])


def _last_index(values: Column, value: Column) -> Column:
    return (F.size(values) - F.array_position(F.reverse(values), value)).cast("int")


def field_binding(field: str, fold_case: bool = False) -> tuple[Column, Column]:
    """(column_index, rule) of one fact field for a file's header.

    Step 1 (header found): the leftmost lower-cased, trimmed piece of the raw
    header line (split on commas, quotes ignored) containing an alias, used if
    a parsed name equals it (or, with ``fold_case``, its lower case does).
    Step 2: the leftmost parsed name whose lower case contains the fallback
    token. A repeated name binds to its last occurrence.
    """
    aliases, token = FIELD_ALIASES[field]
    names = F.col("names")
    pieces = F.transform(F.split(F.col("header"), ",", -1), lambda p: F.lower(unicode_trim(p)))
    piece = F.get(F.filter(pieces, lambda p: _any_contains(p, aliases)), 0)
    compared = F.transform(names, lambda n: F.lower(n)) if fold_case else names
    by_alias = F.when(
        F.col("found") & piece.isNotNull() & F.array_contains(compared, piece), _last_index(compared, piece)
    )
    fallback_name = F.get(F.filter(names, lambda n: F.instr(F.lower(n), token) > 0), 0)
    by_fallback = F.when(fallback_name.isNotNull(), _last_index(names, fallback_name))
    index = F.coalesce(by_alias, by_fallback)
    rule = F.when(by_alias.isNotNull(), "alias").when(by_fallback.isNotNull(), "fallback")
    return index, rule


def file_bindings(layout: DataFrame, fold_case: bool = False) -> DataFrame:
    """One row per file with ``<field>_idx`` and ``<field>_rule`` for the 11 fields."""
    cols = []
    for field in REPORT_FIELDS:
        index, rule = field_binding(field, fold_case)
        cols += [index.alias(f"{field}_idx"), rule.alias(f"{field}_rule")]
    return layout.select("file_id", *cols)


def bind_columns(layout: DataFrame, fold_case: bool = False) -> DataFrame:
    """(file_id, field, column_index, rule), one row per file and field."""
    wide = file_bindings(layout, fold_case)
    entries = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}_idx").alias("column_index"), F.col(f"{f}_rule").alias("rule"))
        for f in REPORT_FIELDS
    ])
    return wide.select("file_id", F.explode(entries).alias("b")).select("file_id", "b.*")
