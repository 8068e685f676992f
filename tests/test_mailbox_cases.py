"""Mail selection on a small made-up mailbox, one thread per rule.

Every message, address and attachment here is made up for the test.
"""

from __future__ import annotations

import base64
import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from adlift.operators import ingest, mailbox
from adlift.schemas import MESSAGE_SCHEMA

SENDER = "reports@example.com"
CSV = b"Date,Debug,Imps.\n2024-01-08,x/default,20000\n"


def zipped(*entries) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


def b64(data: bytes, urlsafe: bool = False) -> str:
    text = (base64.urlsafe_b64encode if urlsafe else base64.b64encode)(data).decode()
    return text.rstrip("=")


def message(thread, mid, parts, when=dt.datetime(2024, 1, 9, 12), sender=SENDER, subject="Daily report", pos=0):
    headers = [{"name": "From", "value": sender}, {"name": "Subject", "value": subject}]
    return (thread, mid, pos, sender, when, headers,
            [{"filename": f, "attachment_id": a} for f, a in parts])


MESSAGES = [
    message("m1", "m1a", [("media.zip", "z1")]),
    message("m2", "m2a", [("report.csv", "c2")], subject="Video daily"),
    message("m3", "m3a", [("video.zip", "z3")], subject="For immediate review"),
    message("m4", "m4a", [("report.csv", "c4")]),
    message("m5", "m5a", [("media.pdf", "p5"), ("media.csv", None)]),
    message("m6", "m6a", [("media.zip", "z6"), ("content.csv", "c6")]),
    message("m7", "m7a", [("media.zip", "z7"), ("content.csv", "c7")]),
    message("m8", "m8a", [("video.csv", "c8a")], pos=0),
    message("m8", "m8b", [("video.csv", "c8b")], pos=1, when=dt.datetime(2024, 1, 9, 13)),
    message("m9", "m9a", [("media.csv", "c9")], when=dt.datetime(2024, 1, 7, 23, 59)),
    message("m10", "m10a", [("media.csv", "c10")], sender="other@example.com"),
    message("m11", "m11a", [("content.csv", "c11a")], sender="other@example.com",
            when=dt.datetime(2023, 12, 1), pos=0),
    message("m11", "m11b", [("media.csv", "c11b")], pos=1),
    message("m8", "m8b", [("video.csv", "c8b")], pos=1, when=dt.datetime(2024, 1, 9, 13)),
]
PAYLOADS = {
    ("m1a", "z1"): b64(zipped(("notes.txt", b"x"), ("a.CSV", CSV), ("b.csv", b"other"))),
    ("m2a", "c2"): b64(CSV, urlsafe=True),
    ("m3a", "z3"): b64(zipped(("dir/", b""), ("dir/r.csv", CSV))),
    ("m4a", "c4"): b64(CSV),
    ("m6a", "z6"): b64(zipped(("readme.txt", b"no report"))),
    ("m6a", "c6"): b64(CSV),
    ("m7a", "z7"): b64(zipped(("r.csv", CSV))[:40]),
    ("m7a", "c7"): b64(CSV),
    ("m8a", "c8a"): b64(CSV),
    ("m8b", "c8b"): b64(CSV),
    ("m9a", "c9"): b64(CSV),
    ("m10a", "c10"): b64(CSV),
    ("m11a", "c11a"): b64(CSV),
    ("m11b", "c11b"): b64(CSV),
}


@pytest.fixture(scope="module")
def mail(spark):
    messages = spark.createDataFrame(MESSAGES, MESSAGE_SCHEMA)
    payloads = spark.createDataFrame([(m, a, d) for (m, a), d in PAYLOADS.items()],
                                     "message_id string, attachment_id string, data string")
    return messages, payloads


def chosen(run):
    return {r.thread_id: r for r in run.isolated.collect()}


def test_thread_rules(mail):
    messages, payloads = mail
    got = chosen(ingest.mail_run(messages, payloads, SENDER, "2024-01-10", 2, None))
    assert set(got) == {"m1", "m2", "m3", "m6", "m7", "m8", "m11"}
    assert got["m1"].filename == "media.zip" and got["m1"].report_type == "Media"
    assert got["m2"].report_type == "Video"
    assert got["m3"].report_type == "Media"
    assert got["m6"].filename == "content.csv" and got["m6"].report_type == "Content"
    assert got["m7"].outcome == "failed" and got["m7"].error == "archive"
    assert got["m8"].message_id == "m8a"
    assert got["m11"].file_id == "m11a/c11a" and got["m11"].report_type == "Content"


def test_zip_entry_choice(spark, mail):
    messages, payloads = mail
    run = ingest.mail_run(messages, payloads, SENDER, "2024-01-10", 2, None)
    lines = {r.file_id: r.line for r in run.parsed.lines.filter(F.col("line_no") == 0).collect()}
    assert lines["m1a/z1"] == "Date,Debug,Imps."


def test_other_threads_load_when_one_fails(mail):
    messages, payloads = mail
    run = ingest.mail_run(messages, payloads, SENDER, "2024-01-10", 2, None)
    loaded = {r.file_id for r in run.loaded_files.collect()}
    stored = {r.file_id for r in run.parsed.evaluated.filter("submitted").collect()}
    assert "m7a/z7" not in loaded and {"m2a/c2", "m6a/c6"} <= stored


def test_thread_cap(spark):
    rows = [message(f"t{i:02d}", f"t{i:02d}", [("media.csv", "a")], when=dt.datetime(2024, 1, 9, 0, i))
            for i in range(12)]
    matches = mailbox.filter_report_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA), SENDER, "2024-01-10")
    capped = sorted((r["rank"], r.thread_id) for r in mailbox.limit_threads(matches, 10).collect())
    assert [t for _, t in capped] == [f"t{i:02d}" for i in range(11, 1, -1)]
    assert len(mailbox.limit_threads(matches, None).collect()) == 12
    backlog = sorted((r["rank"], r.thread_id) for r in mailbox.thread_backlog(matches, 10).collect())
    assert backlog == [(11, "t01"), (12, "t00")]


def test_unread_reports(mail):
    messages, payloads = mail
    run = ingest.mail_run(messages, payloads, SENDER, None, None, None)
    unread = {r.file_id for r in ingest.unread_reports(run.candidates, run.chosen).collect()}
    assert unread == {"m7a/c7", "m8b/c8b", "m11b/c11b"}


def test_backfill_loads_every_part_once(mail):
    messages, payloads = mail
    run = ingest.mail_run(messages, payloads, SENDER, None, None, None, per_thread=False)
    files = sorted(r.file_id for r in run.loaded_files.collect())
    assert len(files) == len(set(files))
    assert {"m8a/c8a", "m8b/c8b", "m11a/c11a", "m11b/c11b", "m9a/c9", "m7a/c7"} <= set(files)
    assert "m10a/c10" not in files
