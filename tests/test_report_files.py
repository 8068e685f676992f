"""Parsing made-up report files: layout, bindings, odd bytes and broken quoting."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from adlift.operators import comparison as cmp
from adlift.operators import ingest, parsing, payloads, rows
from tests import brute_force as bf
from tests.helpers import assert_same_rows

# A made-up report: preamble, header, records with decorated numbers, a blank
# line, a short record, a US-style date, an unqualified tag and an empty tag.
SAMPLE = """Media report
Generated 2024-01-03

Date,Debug,Site,Size,Format,Imps.,Clicks,CTR,RPM,CPM,Revenue
2024-01-01,ABT / floor / 50 / default,a.example,300x250,banner,"12,000",120,1.00%,$2.00,$4.00,$48.00
2024-01-01,ABT / floor / 50 / default,b.example,300x250,banner,500,15,3.00%,$2.00,$4.00,$2.00
2024-01-01,ABT / floor / 50 / active,a.example,300x250,banner,"20,000",400,2.00%,$2.00,$5.00,$100.00

2024-01-02,ABT / floor / 50 / active,b.example
01/02/2024,ABT / floor / 50 / active,c.example,300x250,banner,700,7,1.00%,$2.00,$5.00,$3.50
2024-01-02,ABT / edge / 50 / default,a.example,300x250,banner,"10,000",1,0.01%,$1.00,$1.00,$10.00
2024-01-02,,a.example,300x250,banner,"99,000",1,0.01%,$1.00,$1.00,$99.00
"""


def parse(spark, files: dict[str, bytes], fold_case: bool = False):
    df = spark.createDataFrame([(k, bytearray(v)) for k, v in files.items()], "file_id string, csv binary")
    return ingest.parse_reports(payloads.blocks_of_whole_files(df), fold_case)


def test_sample_report(spark):
    p = parse(spark, {"f": SAMPLE.encode()})
    info = p.info.first()
    assert (info.found, info.header_line_no) == (True, 3)
    stats = rows.ingest_stats(p.info, p.evaluated, p.qualified).first()
    assert (stats.total_rows, stats.inserted_rows, stats.skipped_rows, stats.rejected_rows) == (7, 5, 2, 1)
    assert stats.qualified_variants == ["ABT / floor / 50 / default", "ABT / floor / 50 / active"]
    files = spark.createDataFrame([("f", "Media")], "file_id string, report_type string")
    stored = rows.typed_fact_rows(p.evaluated, files, dt.datetime(2024, 1, 3))
    assert stored.count() == 4
    facts = stored.drop("file_id", "line_no")
    t = cmp.active_ab_tests(facts).first()
    assert (t.ctr_delta_pct, t.rpm_delta_pct, t.cpm_delta_pct, t.revenue_delta_pct) == (-50.0, -50.0, -37.5, 100.0)
    assert t.has_significant_delta is True


HEADERS = {
    "H1": ("Date,Debug,Site,Size,Format,Imps.,Clicks,CTR,RPM,CPM,Revenue", None),
    "H2": ("date,debug,domain,dimension,type,imps,clicks,ctr,rpm,cpm,earnings", None),
    "H3": ("Date,Debug,Domain,Dimension,Type,Imps.,Clicks,CTR,RPM,CPM,Earnings", None),
    "H4": ("Date,Debug,Imps", None),
    "H5": ("date,debug,impressions", None),
    "H6": ("date,debug,imps,ecpm,cpm", None),
    "H7": ("Date,Debug,Imps.,eCPM,CPM", None),
    "H8": ("updated,date,debug,imps", None),
    "H9": ('"date","debug","domain","imps"', None),
}


@pytest.fixture(scope="module")
def bindings(spark):
    files = {k: (h + "\n1,2,3\n").encode() for k, (h, _) in HEADERS.items()}
    p = parse(spark, files)
    got = {}
    for r in parsing.bind_columns(p.layout).collect():
        got.setdefault(r.file_id, {})[r.field] = (r.column_index, r.rule)
    return got


def bound(b, fields):
    return {f for f, (i, _) in b.items() if i is not None} == set(fields)


ALL = set(bf.FIELDS)


def test_header_bindings(bindings):
    assert bound(bindings["H1"], ALL) and {r for _, r in bindings["H1"].values()} == {"fallback"}
    assert bound(bindings["H2"], ALL) and {r for _, r in bindings["H2"].values()} == {"alias"}
    assert bound(bindings["H3"], ALL - {"site", "size", "format", "revenue"})
    assert bindings["H4"]["imps"] == (None, None)
    assert bindings["H5"]["imps"] == (None, None)
    assert bindings["H6"]["rpm"] == (3, "alias") and bindings["H6"]["cpm"] == (3, "alias")
    assert bindings["H7"]["rpm"] == (None, None) and bindings["H7"]["cpm"] == (3, "fallback")
    assert bindings["H8"]["date"] == (0, "alias")
    assert bound(bindings["H9"], {"date", "debug"})


def test_header_bindings_match_brute_force(bindings):
    for key, (header, _) in HEADERS.items():
        expected = bf.read_report((header + "\n1,2,3\n").encode())["bindings"]
        assert bindings[key] == expected, key


def test_fold_case_binds_capitalised_aliases(spark):
    p = parse(spark, {"H3": (HEADERS["H3"][0] + "\n1\n").encode()}, fold_case=True)
    got = {r.field: r.column_index for r in parsing.bind_columns(p.layout, fold_case=True).collect()}
    assert all(v is not None for v in got.values())


ODD_FILES = {
    # CRLF line ends, a byte-order mark and an invalid byte.
    "crlf": b"\xef\xbb\xbfDate,Debug,Imps.\r\n2024-01-01,x/default,20000\r\n2024-01-0\xff,x/default,5\r\n",
    # A record longer than the header, and a quoted field with a line break.
    "quoted": b'Date,Debug,Imps.\n2024-01-01,"x/\ndefault",20000,extra\n2024-01-02,"a ""b""",1\n',
    # A quote that is never closed fails the file.
    "unclosed": b'Date,Debug,Imps.\n2024-01-01,"x/default,20000\n2024-01-02,y,1\n',
    # A quote inside an unquoted field fails the file.
    "stray": b'Date,Debug,Imps.\n2024-01-01,x"y,20000\n',
    "header_only": b"Date,Debug,Imps.\n",
    "line14": ("\n" * 14 + "Date,Debug,Imps.\n2024-01-01,x/a,20000\n").encode(),
    "line15": ("\n" * 15 + "Date,Debug,Imps.\n2024-01-01,x/a,20000\n").encode(),
    "preamble": b"Debug impressions report\nDate,Debug,Imps.\n2024-01-01,x/a,20000\n",
    "empty": b"",
}


@pytest.fixture(scope="module")
def odd_parse(spark):
    return parse(spark, ODD_FILES)


def test_odd_files_match_brute_force(odd_parse):
    layout = {r.file_id: r for r in odd_parse.layout.collect()}
    records = {}
    for r in odd_parse.records.collect():
        records.setdefault(r.file_id, []).append((r.line_no, list(r.cells)))
    for key, data in ODD_FILES.items():
        expected = bf.read_report(data)
        assert layout[key].csv_error == expected["csv_error"], key
        assert (layout[key].found, layout[key].header_line_no) == (expected["found"], expected["header_line_no"]), key
        assert sorted(records.get(key, [])) == sorted((n, c) for n, c in expected["records"]), key


def test_odd_file_details(odd_parse):
    layout = {r.file_id: r for r in odd_parse.layout.collect()}
    assert layout["unclosed"].csv_error and layout["stray"].csv_error and not layout["quoted"].csv_error
    assert layout["line14"].found and not layout["line15"].found
    assert layout["preamble"].header_line_no == 0
    assert layout["header_only"].total_rows == 0
    cells = {(r.file_id, r.line_no): list(r.cells) for r in odd_parse.records.collect()}
    assert cells[("quoted", 1)] == ["2024-01-01", "x/\ndefault", "20000", "extra"]
    assert cells[("quoted", 3)] == ["2024-01-02", 'a "b"', "1"]
    assert cells[("crlf", 2)][0] == "2024-01-0�"


def test_broken_files_bind_like_whole_ones(odd_parse):
    bound_to = {}
    for r in parsing.bind_columns(odd_parse.layout).collect():
        if r.column_index is not None:
            bound_to.setdefault(r.file_id, {})[r.field] = r.column_index
    for key in ("unclosed", "stray", "header_only"):
        assert bound_to[key] == {"date": 0, "debug": 1, "imps": 2}, key


def test_invalid_date_is_rejected(odd_parse, spark):
    reasons = {(r.file_id, r.line_no): r.reject_reason
               for r in odd_parse.evaluated.filter(F.col("submitted")).collect()}
    assert reasons[("crlf", 1)] is None and reasons[("crlf", 2)] == "date"


def test_lines_round_trip(spark, odd_parse):
    got = {}
    for r in odd_parse.lines.collect():
        got.setdefault(r.file_id, []).append((r.line_no, r.line))
    for key, data in ODD_FILES.items():
        text = "\n".join(line for _, line in sorted(got[key]))
        assert text == data.decode("utf-8", errors="replace").replace("\r\n", "\n"), key


@pytest.mark.parametrize("block_bytes", [7, 64, 1000])
def test_blocks_of_any_size_parse_like_the_whole_file(spark, block_bytes):
    # Made-up reports: quoted line breaks that span many blocks, CRLF, and blank lines inside and outside quotes.
    quoted = 'a "preamble\r\nDate,Debug,Imps.\r\n' + "".join(
        f'2024-01-0{i % 9 + 1},"t / {i} / a\r\n\n  \nb, ""x"" ","{i},000"\r\n\r\n \n' for i in range(40))
    files = {"plain.csv": SAMPLE.encode(), "quoted.csv": quoted.encode(), "open.csv": (quoted + '"').encode(),
             "empty.csv": b"", "long.csv": b"debug,imps\n" + b"x" * 500 + b",3\n"}
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("readme.txt", "none")
        archive.writestr("in/REPORT.CSV", quoted)
    cut = packed.getvalue()
    packed_files = {**files, "packed.zip": cut, "cut.zip": cut[:-30]}
    rows_ = [(k, k, bytearray(v)) for k, v in packed_files.items()] + [("none.csv", "none.csv", None)]
    df = spark.createDataFrame(rows_, "file_id string, filename string, content binary")
    blocks = payloads.report_blocks(df, block_bytes).cache()
    status = {r.file_id: r.status for r in blocks.filter("status IS NOT NULL").collect()}
    assert status == {**dict.fromkeys(packed_files, "ok"), "cut.zip": "error", "none.csv": "unreadable"}
    assert blocks.filter("file_id = 'packed.zip'").count() > (1 if block_bytes < 1000 else 0)
    by_block = ingest.parse_reports(ingest.loadable_blocks(blocks))
    whole = parse(spark, {**files, "packed.zip": quoted.encode()})
    for name in ("info", "parsed", "layout", "evaluated"):
        assert_same_rows(getattr(by_block, name).collect(), getattr(whole, name).collect())
    assert by_block.records.filter("file_id = 'quoted.csv'").count() == 40
