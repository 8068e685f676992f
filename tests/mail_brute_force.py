"""A plain-Python reading of the mailbox selection, for the ingestion tests."""

from __future__ import annotations

import datetime as dt

import duckdb

from tests import brute_force as bf

SENDER = "reports@adstats.example"


def load_mailbox(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    messages = {}
    for row in con.execute(
            f"SELECT thread_id, message_id, position, sender, timezone('UTC', received_at), headers, parts "
            f"FROM read_parquet('{base}/mail_messages.parquet')").fetchall():
        messages.setdefault(row[1], row)
    payloads = {}
    for mid, aid, data in con.execute(
            f"SELECT message_id, attachment_id, data FROM read_parquet('{base}/mail_attachments.parquet')").fetchall():
        payloads.setdefault((mid, aid), data)
    return list(messages.values()), payloads


def sender_ok(sender) -> bool:
    return sender is not None and bf.strip_ws(sender).lower() == SENDER


def has_attachment(parts) -> bool:
    return any(p["attachment_id"] for p in parts)


def candidates(messages, threads):
    out = []
    for tid, mid, pos, sender, received, headers, parts in messages:
        if tid not in threads:
            continue
        subject = next((h["value"] for h in headers if h["name"] == "Subject"), None)
        for no, p in enumerate(parts):
            name, aid = p["filename"], p["attachment_id"]
            if name is None or not aid or not name.lower().endswith((".zip", ".csv")):
                continue
            s = name.lower() + " " + (subject or "").lower()
            rtype = "Media" if "media" in s else "Video" if "video" in s else "Content" if "content" in s else None
            if rtype:
                out.append({"thread_id": tid, "message_id": mid, "position": pos, "part_no": no, "filename": name,
                            "attachment_id": aid, "report_type": rtype, "file_id": f"{mid}/{aid}"})
    return out


def outcome(cand, payloads):
    """(status, error, csv bytes) of a candidate."""
    data = payloads.get((cand["message_id"], cand["attachment_id"]))
    content = bf.decode_payload(data) if data is not None else None
    if content is None:
        return "error", "payload", None
    if cand["filename"].lower().endswith(".csv"):
        return "ok", None, content
    _, csv, status = bf.unzip(content)
    return status, ("archive" if status == "error" else None), csv


def stored_rows(files):
    """Fact rows (without load time) of (report_type, csv bytes) files that parse."""
    out = []
    for rtype, data in files:
        report = bf.read_report(data)
        if report["csv_error"]:
            continue
        for r in report["rows"]:
            if r["submitted"] and r["reject_reason"] is None:
                m = r["date"].split("-") if r["date"] else None
                day = dt.date(int(m[0]), int(m[1]), int(m[2])) if m else None
                out.append((rtype, day, r["debug"], r["site"], r["size"], r["format"], int(r["imps"]),
                            int(r["clicks"]), r["ctr"], r["rpm"], r["cpm"], r["revenue"]))
    return out


def backfill(base: str):
    messages, payloads = load_mailbox(base)
    threads = {m[0] for m in messages if sender_ok(m[3]) and has_attachment(m[6])}
    chosen = {}
    for c in sorted(candidates(messages, threads), key=lambda c: (c["thread_id"], c["position"], c["part_no"])):
        chosen.setdefault(c["file_id"], c)
    files = []
    for c in chosen.values():
        status, _, csv = outcome(c, payloads)
        if status == "ok":
            files.append((c["report_type"], csv))
    return stored_rows(files)


def first_reports(base: str, as_of=dt.date(2026, 7, 1), lookback=2, cap=10):
    """{thread_id: (candidate, status, error, csv)} of one capped run."""
    messages, payloads = load_mailbox(base)
    cutoff = as_of - dt.timedelta(days=lookback)
    last = {}
    for m in messages:
        if sender_ok(m[3]) and has_attachment(m[6]) and m[4].date() >= cutoff:
            last[m[0]] = max(last.get(m[0], m[4]), m[4])
    ranked = sorted(last, key=lambda t: (-last[t].timestamp(), t))[:cap]
    out = {}
    for c in sorted(candidates(messages, set(ranked)), key=lambda c: (c["position"], c["part_no"])):
        if c["thread_id"] in out:
            continue
        status, error, csv = outcome(c, payloads)
        if status == "no_csv":
            continue
        if status == "ok" and bf.read_report(csv)["csv_error"]:
            error = "csv"
        out[c["thread_id"]] = (c, status, error, csv)
    return out, ranked
