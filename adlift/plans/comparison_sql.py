"""Reference SQL (DuckDB dialect) for tagged facts, their test keys and labels, and qualified tags.

Each constant reads the views ``media_report``, ``video_report`` and ``content_report``. The
tests run these statements on the same Parquet tables and compare them with the Spark jobs.
"""

# Unicode white space for RE2 (the White_Space property).
_WS = r"[\t\n\x{0B}\f\r\x{85}\pZ]"

TAGGED_FACTS_SQL = """
SELECT ingest_timestamp, 'Media' AS report_type, date, debug, site, size, format,
       imps, clicks, ctr, rpm, cpm, revenue FROM media_report
UNION ALL
SELECT ingest_timestamp, 'Video', date, debug, site, size, format,
       imps, clicks, ctr, rpm, cpm, revenue FROM video_report
UNION ALL
SELECT ingest_timestamp, 'Content', date, debug, site, size, format,
       imps, clicks, ctr, rpm, cpm, revenue FROM content_report
"""

# The tag's last slash parts key and label. Without a slash all of it is the label, and a
# tag that ends in a slash has neither.
ALL_PARSED_FACTS_SQL = f"""
WITH cut AS (
  SELECT *, string_split(debug, '/') AS pieces FROM ({TAGGED_FACTS_SQL}) f
), named AS (
  SELECT * EXCLUDE (pieces), nullif(pieces[-1], '') AS last_piece,
         CASE WHEN len(pieces) > 1 AND pieces[-1] <> '' THEN array_to_string(pieces[:-2], '/') END AS other_pieces
  FROM cut
)
SELECT * EXCLUDE (last_piece, other_pieces),
  regexp_replace(other_pieces, '^{_WS}+|{_WS}+$', '', 'g') AS test_key,
  regexp_replace(last_piece, '^{_WS}+|{_WS}+$', '', 'g') AS variant_label
FROM named
"""

PARSED_FACTS_SQL = f"SELECT * FROM ({ALL_PARSED_FACTS_SQL}) a WHERE debug IS NOT NULL"

QUALIFIED_VARIANTS_SQL = f"""
SELECT DISTINCT report_type, test_key, variant_label, debug
FROM ({PARSED_FACTS_SQL}) p WHERE imps > 10000
"""
