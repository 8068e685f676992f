"""Schemas and fixed names shared by the jobs."""

from pyspark.sql import types as T

# The three report tables and the report type each one holds.
REPORT_TABLES = (
    ("media_report", "Media"),
    ("video_report", "Video"),
    ("content_report", "Content"),
)
TABLE_FOR_TYPE = {tag: name for name, tag in REPORT_TABLES}

FACT_SCHEMA = T.StructType(
    [
        T.StructField("ingest_timestamp", T.TimestampType(), False),
        T.StructField("report_type", T.StringType(), False),
        T.StructField("date", T.DateType()),
        T.StructField("debug", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("imps", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
        T.StructField("rpm", T.DoubleType()),
        T.StructField("cpm", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Fact fields read from a report file, in binding order.
TEXT_FIELDS = ("date", "debug", "site", "size", "format")
NUMBER_FIELDS = ("imps", "clicks", "ctr", "rpm", "cpm", "revenue")
REPORT_FIELDS = (
    "debug", "imps", "date", "site", "size", "format",
    "clicks", "ctr", "rpm", "cpm", "revenue",
)

# Header binding rule: per field, the aliases looked for in the lower-cased
# header pieces, then the fallback token looked for in the parsed names.
FIELD_ALIASES = {
    "debug": (("debug",), "debug"),
    "imps": (("imps",), "imps."),
    "date": (("date",), "date"),
    "site": (("site", "domain"), "site"),
    "size": (("size", "dimension"), "size"),
    "format": (("format", "type"), "format"),
    "clicks": (("click",), "clicks"),
    "ctr": (("ctr",), "ctr"),
    "rpm": (("rpm", "ecpm"), "rpm"),
    "cpm": (("cpm",), "cpm"),
    "revenue": (("rev", "earn", "income"), "revenue"),
}

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("thread_id", T.StringType()),
        T.StructField("message_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("sender", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField(
            "headers",
            T.ArrayType(
                T.StructType(
                    [T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]
                )
            ),
        ),
        T.StructField(
            "parts",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("filename", T.StringType()),
                        T.StructField("attachment_id", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Defaults of the report feed.
DEFAULT_SENDER = "reports@adstats.example"
MIN_IMPS = 10000
SIGNIFICANCE_THRESHOLD = 0.10
HEADER_SCAN_LINES = 15
