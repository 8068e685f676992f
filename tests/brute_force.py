"""A plain-Python, one-file-at-a-time reading of the report rules.

It is written independently of the Spark jobs (a character-by-character CSV
state machine instead of regular expressions) and serves as the expected
result for the parsing and ingestion jobs on small inputs.
"""

from __future__ import annotations

import base64
import datetime as dt
import io
import math
import re
import zipfile

# Unicode White_Space characters.
WS = set("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | {chr(c) for c in range(0x2000, 0x200B)}
NUMBER_NOISE = WS | {",", "$", "%", "\ufeff"}
ALIASES = {
    "debug": (("debug",), "debug"), "imps": (("imps",), "imps."), "date": (("date",), "date"),
    "site": (("site", "domain"), "site"), "size": (("size", "dimension"), "size"),
    "format": (("format", "type"), "format"), "clicks": (("click",), "clicks"), "ctr": (("ctr",), "ctr"),
    "rpm": (("rpm", "ecpm"), "rpm"), "cpm": (("cpm",), "cpm"), "revenue": (("rev", "earn", "income"), "revenue"),
}
FIELDS = ("debug", "imps", "date", "site", "size", "format", "clicks", "ctr", "rpm", "cpm", "revenue")


def strip_ws(s: str) -> str:
    i, j = 0, len(s)
    while i < j and s[i] in WS:
        i += 1
    while j > i and s[j - 1] in WS:
        j -= 1
    return s[i:j]


def decode_payload(data):
    if data is None:
        return None
    text = re.sub(r"\s+", "", data)
    if not re.fullmatch(r"[A-Za-z0-9+/_-]*={0,2}", text) or len(text.rstrip("=")) % 4 == 1:
        return None
    text = text.replace("-", "+").replace("_", "/").rstrip("=")
    return base64.b64decode(text + "=" * (-len(text) % 4))


def unzip(content: bytes):
    """(entry name, bytes, status) of the first CSV entry."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for info in archive.infolist():
            if not info.is_dir() and info.filename.lower().endswith(".csv"):
                try:
                    return info.filename, archive.read(info), "ok"
                except Exception:
                    return info.filename, None, "error"
    except Exception:
        return None, None, "error"
    return None, None, "no_csv"


def lines_of(data: bytes) -> list[str]:
    pieces = data.decode("utf-8", errors="replace").split("\n")
    return [p[:-1] if p.endswith("\r") and i < len(pieces) - 1 else p for i, p in enumerate(pieces)]


def locate(lines: list[str]):
    for i, line in enumerate(lines[:15]):
        low = line.lower()
        if "debug" in low and "imp" in low:
            return True, i, line
    for i, line in enumerate(lines):
        if line:
            return False, i, line
    return False, None, None


class CsvError(Exception):
    pass


def parse_csv(lines: list[str], start: int):
    """[(line_no, cells)] of the text from ``start``; raises CsvError when malformed."""
    text = "\n".join(lines[start:])
    records, cells, field = [], [], []
    quoted = in_quotes = closed = False
    line_no, record_line = start, start
    i, n = 0, len(text)

    def end_field():
        value = "".join(field)
        cells.append(value if quoted else strip_ws(value))

    while i < n:
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < n and text[i + 1] == '"':
                    field.append('"')
                    i += 1
                else:
                    in_quotes, closed = False, True
            else:
                if ch == "\n":
                    line_no += 1
                field.append(ch)
        elif ch == ",":
            end_field()
            field, quoted, closed = [], False, False
        elif ch == "\n":
            end_field()
            if not (len(cells) == 1 and not quoted and cells[0] == ""):
                records.append((record_line, cells))
            cells, field, quoted, closed = [], [], False, False
            line_no += 1
            record_line = line_no
        elif closed:
            if ch not in WS:
                raise CsvError("text after a closing quote")
        elif ch == '"':
            if quoted or strip_ws("".join(field)):
                raise CsvError("quote inside an unquoted field")
            field, quoted, in_quotes = [], True, True
        else:
            field.append(ch)
        i += 1
    if in_quotes:
        raise CsvError("unclosed quote")
    end_field()
    if not (len(cells) == 1 and not quoted and cells[0] == ""):
        records.append((record_line, cells))
    return records


def bind(found: bool, header, names, fold_case: bool = False):
    """{field: (index, rule)} by alias, then fallback token; last occurrence of a name."""
    result = {}
    pieces = [strip_ws(p).lower() for p in header.split(",")] if header is not None else []
    names = names or []
    compared = [n.lower() for n in names] if fold_case else names
    for field in FIELDS:
        aliases, token = ALIASES[field]
        index = rule = None
        if found:
            piece = next((p for p in pieces if any(a in p for a in aliases)), None)
            if piece is not None and piece in compared:
                index, rule = len(compared) - 1 - compared[::-1].index(piece), "alias"
        if index is None:
            name = next((x for x in names if token in x.lower()), None)
            if name is not None:
                index, rule = len(names) - 1 - names[::-1].index(name), "fallback"
        result[field] = (index, rule)
    return result


NUMBER = re.compile(r"[+-]?(?:Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")


def clean_number(raw) -> float:
    text = "".join(c for c in (raw or "") if c not in NUMBER_NOISE)
    m = NUMBER.match(text)
    if not m:
        return 0.0
    value = float(m.group(0))
    return 0.0 if math.isnan(value) else value


def reject_reason(row) -> str | None:
    date = row["date"]
    if date is not None:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", date)
        try:
            if not m:
                raise ValueError
            dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            return "date"
    for c in ("imps", "clicks"):
        v = row[c]
        if math.isinf(v) or v != math.floor(v) or not (-2.0**63 <= v < 2.0**63):
            return c
    if any(math.isinf(row[c]) for c in ("ctr", "rpm", "cpm", "revenue")):
        return "number"
    return None


def header_names(lines: list[str]):
    """The cells of the first line that isn't blank, if it is well formed in itself."""
    try:
        return next((cells for line in lines if strip_ws(line) for _, cells in parse_csv([line], 0)), None)
    except CsvError:
        return None


def read_report(data: bytes, fold_case: bool = False, min_imps: int = 10000):
    """Everything the parsing jobs say about one report file."""
    lines = lines_of(data)
    found, header_no, header = locate(lines)
    start = header_no if found else 0
    out = {"lines": lines, "found": found, "header_line_no": header_no, "header": header}
    try:
        records = parse_csv(lines, start)
    except CsvError:
        out.update(csv_error=True, records=[], rows=[],
                   bindings=bind(found, header, header_names(lines[start:]), fold_case),
                   qualified=[], total=0, inserted=0, rejected=0)
        return out
    names = records[0][1] if records else None
    data_records = records[1:]
    bindings = bind(found, header, names, fold_case)
    rows = []
    for line_no, cells in data_records:
        def cell(f):
            idx = bindings[f][0]
            return cells[idx] if idx is not None and idx < len(cells) else ""
        row = {"line_no": line_no}
        for f in ("date", "debug", "site", "size", "format"):
            row[f] = cell(f) or None
        for f in ("imps", "clicks", "ctr", "rpm", "cpm", "revenue"):
            row[f] = clean_number(cell(f))
        rows.append(row)
    first = {}
    for r in rows:
        if r["debug"] is not None and r["imps"] > min_imps and r["debug"] not in first:
            first[r["debug"]] = r["line_no"]
    for r in rows:
        r["submitted"] = r["debug"] in first
        r["reject_reason"] = reject_reason(r) if r["submitted"] else None
    out.update(csv_error=False, records=data_records, bindings=bindings, rows=rows,
               qualified=sorted(first, key=first.get), qualified_first=first, total=len(rows),
               inserted=sum(r["submitted"] for r in rows),
               rejected=sum(r["reject_reason"] is not None for r in rows))
    return out


def report_files(base: str):
    """{file_id: csv bytes} of every mail report part and landed report file."""
    import duckdb

    con = duckdb.connect()
    parts = con.execute(
        f"""SELECT DISTINCT m.message_id, p.attachment_id, p.filename
            FROM (SELECT message_id, unnest(parts) AS p FROM read_parquet('{base}/mail_messages.parquet')) m,
                 LATERAL (SELECT m.p.filename AS filename, m.p.attachment_id AS attachment_id) p
            WHERE p.filename IS NOT NULL AND p.attachment_id IS NOT NULL AND p.attachment_id <> ''
              AND (lower(p.filename) LIKE '%.zip' OR lower(p.filename) LIKE '%.csv')"""
    ).fetchall()
    payloads = {}
    for mid, aid, data in con.execute(
            f"SELECT message_id, attachment_id, data FROM read_parquet('{base}/mail_attachments.parquet')").fetchall():
        payloads.setdefault((mid, aid), data)
    files = {}
    names = {}
    for mid, aid, name in parts:
        names.setdefault((mid, aid), min(name, names.get((mid, aid), name)))
    for (mid, aid), name in names.items():
        if (mid, aid) not in payloads:
            continue
        content = decode_payload(payloads[(mid, aid)])
        if content is None:
            continue
        fid = f"{mid}/{aid}"
        if name.lower().endswith(".csv"):
            files[fid] = content
        else:
            _, data, status = unzip(content)
            if status == "ok":
                files[fid] = data
    for path, content in con.execute(f"SELECT path, content FROM read_parquet('{base}/landed_reports.parquet')").fetchall():
        low = path.lower()
        if low.endswith(".csv"):
            files[path] = bytes(content)
        elif low.endswith(".zip"):
            _, data, status = unzip(bytes(content))
            if status == "ok":
                files[path] = data
    return files
