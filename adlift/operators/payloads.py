"""Attachment payloads: base64 decoding and taking the CSV out of ZIP archives.

Decoding runs in the JVM, archives are read in Python. An archive cannot be split, so its
inflation is serial, but it streams: ``report_blocks`` writes the CSV as blocks of whole lines
while it inflates. A task thus holds one block of a report at a time, whatever the report's
size, and later steps spread the blocks over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlift.functions.text import ends_with_any_case

# Base64 in either alphabet, padding optional.
BASE64_TEXT = r"\A[A-Za-z0-9+/_-]*={0,2}\z"

EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("entry_name", T.StringType()),
        T.StructField("csv", T.BinaryType()),
        T.StructField("status", T.StringType()),
    ]
)


#: Bytes of a report that one row holds; a longer line makes a longer block.
BLOCK_BYTES = 8 * 1024 * 1024

BLOCK_SCHEMA = "file_id string, block_no int, first_line_no long, csv binary, status string"


def file_id(message_id, attachment_id):
    return F.concat_ws("/", message_id, attachment_id)


def decode_base64(data):
    """Bytes of base64 text in the standard or URL-safe alphabet; NULL when invalid."""
    text = F.regexp_replace(data, r"\s+", "")
    body = F.regexp_replace(text, "=+\\z", "")
    valid = text.rlike(BASE64_TEXT) & ((F.length(body) % 4) != 1)
    return F.when(valid, F.try_to_binary(F.translate(text, "-_", "+/"), F.lit("base64")))


def read_attachments(parts: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per distinct (message, attachment) of the parts that has a payload."""
    wanted = parts.groupBy("message_id", "attachment_id").agg(F.min("filename").alias("filename"))
    found = (
        wanted.join(payloads.select("message_id", "attachment_id", "data"), ["message_id", "attachment_id"])
        .dropDuplicates(["message_id", "attachment_id"])
    )
    content = decode_base64(F.col("data"))
    return found.select(
        file_id(F.col("message_id"), F.col("attachment_id")).alias("file_id"),
        "message_id", "attachment_id", "filename",
        content.alias("content"),
        F.when(content.isNotNull(), "ok").otherwise("error").alias("status"),
    )


def _unzipper():
    """The archive step run by Python workers, built as a closure so that it is
    shipped by value and needs nothing but the standard library and pyarrow."""

    def first_csv_entry(content):
        import io
        import zipfile

        if content is None:
            return None, None, "error"
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                for info in archive.infolist():
                    if info.is_dir() or not info.filename.lower().endswith(".csv"):
                        continue
                    try:
                        return info.filename, archive.read(info), "ok"
                    except Exception:
                        return info.filename, None, "error"
        except Exception:
            return None, None, "error"
        return None, None, "no_csv"

    def unzip_batches(batches):
        import pyarrow as pa

        schema = pa.schema([("file_id", pa.string()), ("filename", pa.string()), ("entry_name", pa.string()),
                            ("csv", pa.binary()), ("status", pa.string())])
        for batch in batches:
            ids, names, contents = batch.column("file_id"), batch.column("filename"), batch.column("content")
            for i in range(batch.num_rows):
                entry, data, status = first_csv_entry(contents[i].as_py())
                # One output batch per archive keeps at most one inflated entry in memory.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i].as_py()], pa.string()), pa.array([names[i].as_py()], pa.string()),
                     pa.array([entry], pa.string()), pa.array([data], pa.binary()),
                     pa.array([status], pa.string())],
                    schema=schema,
                )

    return unzip_batches


def _block_reader(block_bytes: int):
    """The step that cuts reports into blocks; a closure like the archive step."""

    def open_report(filename, content):
        """The report's byte stream, or None if an archive holds none."""
        import io
        import zipfile

        if filename.lower().endswith(".csv"):
            return io.BytesIO(content)
        archive = zipfile.ZipFile(io.BytesIO(content))
        named = (i for i in archive.infolist() if not i.is_dir() and i.filename.lower().endswith(".csv"))
        entry = next(named, None)
        return archive.open(entry) if entry else None

    def whole_lines(stream):
        """Blocks that end at a line break, which is left out; the last holds what follows it."""
        held, chunk = [], stream.read(block_bytes)
        while following := stream.read(block_bytes):
            end = chunk.rfind(b"\n")
            if end < 0:
                held.append(chunk)
            else:
                yield b"".join([*held, chunk[:end]]).removesuffix(b"\r")
                held = [chunk[end + 1 :]]
            chunk = following
        yield b"".join([*held, chunk])

    def file_blocks(filename, content):
        """(block_no, first_line_no, csv, status); the last row of a file has the status."""
        number, line_no, last = 0, 0, None
        try:
            stream = open_report(filename, content)
            if stream is None:
                yield 0, 0, None, "no_csv"
                return
            for block in whole_lines(stream):
                if last is not None:
                    yield number, line_no, last, None
                    number, line_no = number + 1, line_no + last.count(b"\n") + 1
                last = block
        except Exception:  # a broken archive fails its own file only
            yield number, line_no, None, "error"
            return
        yield number, line_no, last, "ok"

    def read(batches):
        import pyarrow as pa

        names = ["file_id", "block_no", "first_line_no", "csv", "status"]
        types = [pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.string()]
        for batch in batches:
            for i in range(batch.num_rows):
                file, filename, content = (batch.column(c)[i].as_py() for c in range(3))
                rows = [(0, 0, None, "unreadable")] if content is None else file_blocks(filename, content)
                for row in rows:
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((file, *row), types)], names)

    return read


def report_blocks(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The CSV report of each file (file_id, filename, content) in blocks of whole lines.

    The last row of each file has a status: ok, no_csv, error (broken archive) or unreadable
    (no content). An error can come after blocks, so only blocks of ok files count.
    """
    return files.select("file_id", "filename", "content").mapInArrow(_block_reader(block_bytes), BLOCK_SCHEMA)


def blocks_of_whole_files(csvs: DataFrame) -> DataFrame:
    """Reports that are held as one value each (file_id, csv), as one block each."""
    return csvs.select("file_id", F.lit(0).alias("block_no"), F.lit(0).cast("long").alias("first_line_no"), "csv")


def extract_report_csv(files: DataFrame) -> DataFrame:
    """The CSV report of each decoded file: a .csv passes through, a .zip yields
    its first non-directory entry ending in .csv (status ok, no_csv or error)."""
    name = F.col("filename")
    csvs = files.filter(ends_with_any_case(name, ".csv")).select(
        "file_id", "filename", F.lit(None).cast("string").alias("entry_name"),
        F.col("content").alias("csv"),
        F.when(F.col("content").isNotNull(), "ok").otherwise("error").alias("status"),
    )
    zips = files.filter(ends_with_any_case(name, ".zip") & ~ends_with_any_case(name, ".csv"))
    unpacked = zips.select("file_id", "filename", "content").mapInArrow(_unzipper(), EXTRACT_SCHEMA)
    return csvs.unionByName(unpacked)


def landed_report_files(landed: DataFrame) -> DataFrame:
    """Landing-folder files named like reports, as decoded files keyed by path."""
    name = F.regexp_extract(F.col("path"), r"[^/]*\z", 0)
    return landed.filter(ends_with_any_case(F.col("path"), ".csv", ".zip")).select(
        F.col("path").alias("file_id"), name.alias("filename"), "content", F.lit("ok").alias("status")
    )
