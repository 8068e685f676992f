"""Reference SQL (DuckDB dialect) stating what the audit and breakdown jobs return.

The statements read the views ``media_report``, ``video_report`` and
``content_report``; the approximate jobs have no exact statement.
"""

from adlift.plans.comparison_sql import (
    ALL_PARSED_FACTS_SQL,
    PARSED_FACTS_SQL,
    TAGGED_FACTS_SQL,
)


def _ratio(m: str) -> str:
    """The relative change of a measure from the default to the active arm; NULL if undefined."""
    change = f"(active_{m} - default_{m}) / nullif(default_{m}, 0)"
    return f"CASE WHEN isfinite({change}) THEN {change} END"


REPORT_DATE_COVERAGE_SQL = f"""
SELECT report_type, date, COUNT(*) AS rows, COUNT(DISTINCT ingest_timestamp) AS loads,
  MIN(ingest_timestamp) AS first_load, MAX(ingest_timestamp) AS last_load,
  SUM(imps) AS imps, SUM(revenue) AS revenue
FROM ({TAGGED_FACTS_SQL}) f GROUP BY 1, 2
"""

REPEATED_LOAD_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT report_type, date, ingest_timestamp,
    CAST(row_number() OVER (PARTITION BY report_type, date ORDER BY ingest_timestamp) AS INTEGER) AS load_no,
    COUNT(*) OVER (PARTITION BY report_type, date) AS loads, rows, imps
  FROM (SELECT report_type, date, ingest_timestamp, COUNT(*) AS rows, SUM(imps) AS imps
        FROM ({TAGGED_FACTS_SQL}) f WHERE date IS NOT NULL GROUP BY 1, 2, 3) l
) x WHERE loads >= 2
"""

LATE_ARRIVING_ROWS_SQL = f"""
SELECT report_type, load_day, COUNT(*) AS rows, COUNT(date) AS dated_rows,
  COUNT(*) FILTER (WHERE delay_days > 2) AS late_rows, CAST(MAX(delay_days) AS INTEGER) AS max_delay_days
FROM (SELECT report_type, date, CAST(timezone('UTC', ingest_timestamp) AS DATE) AS load_day,
             date_diff('day', date, CAST(timezone('UTC', ingest_timestamp) AS DATE)) AS delay_days
      FROM ({TAGGED_FACTS_SQL}) f) d
GROUP BY 1, 2
"""

UNTAGGED_ROWS_SUMMARY_SQL = f"""
SELECT report_type, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE debug IS NULL) AS null_debug,
  COUNT(*) FILTER (WHERE debug IS NOT NULL AND test_key IS NULL) AS no_key,
  COUNT(*) FILTER (WHERE test_key = '') AS empty_key,
  COUNT(*) FILTER (WHERE debug IS NOT NULL AND variant_label IS NULL) AS no_label,
  SUM(imps) FILTER (WHERE debug IS NULL OR test_key IS NULL OR test_key = '' OR variant_label IS NULL)
    AS unusable_imps
FROM ({ALL_PARSED_FACTS_SQL}) p GROUP BY 1
"""

TAG_SPELLING_VARIANTS_SQL = f"""
SELECT report_type, test_key, variant_label, COUNT(*) AS spellings,
  COUNT(*) FILTER (WHERE peak > 10000) AS qualified_spellings,
  list_sort(list(debug)) AS debugs, SUM(n) AS rows
FROM (SELECT report_type, test_key, variant_label, debug, COUNT(*) AS n, MAX(imps) AS peak
      FROM ({PARSED_FACTS_SQL}) p
      WHERE test_key IS NOT NULL AND variant_label IS NOT NULL GROUP BY 1, 2, 3, 4) s
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2
"""

REPORT_TYPE_CONFLICTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, report_type AS stored_type, COUNT(*) AS rows,
  MIN(ingest_timestamp) AS first_load, MAX(ingest_timestamp) AS last_load
FROM {name} WHERE report_type IS DISTINCT FROM '{tag}' GROUP BY 2"""
    for name, tag in (("media_report", "Media"), ("video_report", "Video"), ("content_report", "Content"))
)

RETENTION_PREVIEW_SQL = f"""
SELECT report_type, date, COUNT(*) AS rows, SUM(imps) AS imps
FROM ({TAGGED_FACTS_SQL}) f WHERE date <= DATE '2026-01-10' GROUP BY 1, 2
"""

# Rows of qualified variants (spellings merged) of the tests the comparison lists.
_TEST_ROWS_SQL = f"""
WITH parsed AS ({PARSED_FACTS_SQL}),
q AS (SELECT report_type, test_key, variant_label FROM parsed
      WHERE test_key IS NOT NULL AND variant_label IS NOT NULL GROUP BY 1, 2, 3 HAVING MAX(imps) > 10000),
t AS (SELECT report_type, test_key FROM q GROUP BY 1, 2 HAVING COUNT(DISTINCT variant_label) > 1)
SELECT p.* FROM parsed p JOIN q USING (report_type, test_key, variant_label) JOIN t USING (report_type, test_key)
"""


def _side_by_side_sql(dims: str, where: str = "") -> str:
    sides = []
    for m, fn in (("imps", "SUM"), ("ctr", "AVG"), ("rpm", "AVG"), ("cpm", "AVG"), ("revenue", "SUM")):
        for label in ("default", "active"):
            sides.append(f"{fn}({m}) FILTER (WHERE variant_label = '{label}') AS {label}_{m}")
    deltas = ", ".join(f"({_ratio(m)}) * 100 AS {m}_delta_pct" for m in ("ctr", "rpm", "cpm", "revenue"))
    return f"""
SELECT report_type, test_key, {dims},
  default_imps, active_imps, default_ctr, active_ctr, default_rpm, active_rpm,
  default_cpm, active_cpm, default_revenue, active_revenue, {deltas}
FROM (SELECT report_type, test_key, {dims}, {", ".join(sides)}
      FROM ({_TEST_ROWS_SQL}) r WHERE variant_label IN ('default', 'active') {where}
      GROUP BY ALL) g
"""


TEST_DAILY_COMPARISON_SQL = _side_by_side_sql("date", "AND date IS NOT NULL")
TEST_SITE_COMPARISON_SQL = _side_by_side_sql("site")
TEST_SIZE_FORMAT_COMPARISON_SQL = _side_by_side_sql("size, format")

TOP_SITES_PER_TEST_SQL = f"""
SELECT * FROM (
  SELECT report_type, test_key, site, imps,
    CAST(row_number() OVER (PARTITION BY report_type, test_key
                            ORDER BY imps DESC NULLS LAST, site ASC NULLS LAST) AS INTEGER) AS rank
  FROM (SELECT report_type, test_key, site, SUM(imps) AS imps FROM ({_TEST_ROWS_SQL}) r GROUP BY 1, 2, 3) s
) x WHERE rank <= 10
"""

CUMULATIVE_TEST_DELTAS_SQL = f"""
WITH parsed AS (SELECT * FROM ({PARSED_FACTS_SQL}) p WHERE date IS NOT NULL),
dates AS (SELECT DISTINCT date AS as_of_date FROM ({TAGGED_FACTS_SQL}) f WHERE date IS NOT NULL),
pd AS (SELECT d.as_of_date, p.* FROM dates d JOIN parsed p ON p.date <= d.as_of_date),
q AS (SELECT DISTINCT as_of_date, report_type, test_key, variant_label, debug FROM pd WHERE imps > 10000),
vm AS (SELECT p.as_of_date, p.report_type, p.test_key, p.variant_label, p.debug,
         MAX(imps) AS peak_imps, SUM(imps) AS total_imps, AVG(ctr) AS avg_ctr, AVG(rpm) AS avg_rpm,
         AVG(cpm) AS avg_cpm, SUM(revenue) AS total_revenue
       FROM pd p JOIN q ON p.as_of_date = q.as_of_date AND p.report_type = q.report_type
         AND p.test_key = q.test_key AND p.variant_label = q.variant_label
       GROUP BY 1, 2, 3, 4, 5),
pv AS (SELECT as_of_date, report_type, test_key,
         MAX(CASE WHEN variant_label = 'default' THEN avg_ctr END) AS default_ctr,
         MAX(CASE WHEN variant_label = 'active' THEN avg_ctr END) AS active_ctr,
         MAX(CASE WHEN variant_label = 'default' THEN avg_rpm END) AS default_rpm,
         MAX(CASE WHEN variant_label = 'active' THEN avg_rpm END) AS active_rpm,
         MAX(CASE WHEN variant_label = 'default' THEN avg_cpm END) AS default_cpm,
         MAX(CASE WHEN variant_label = 'active' THEN avg_cpm END) AS active_cpm,
         MAX(CASE WHEN variant_label = 'default' THEN total_revenue END) AS default_revenue,
         MAX(CASE WHEN variant_label = 'active' THEN total_revenue END) AS active_revenue,
         COUNT(DISTINCT variant_label) AS variant_count
       FROM vm GROUP BY 1, 2, 3)
SELECT report_type, test_key, as_of_date, variant_count,
  ({_ratio('ctr')}) * 100 AS ctr_delta_pct, ({_ratio('rpm')}) * 100 AS rpm_delta_pct,
  ({_ratio('cpm')}) * 100 AS cpm_delta_pct, ({_ratio('revenue')}) * 100 AS revenue_delta_pct,
  (abs({_ratio('ctr')}) > 0.10 OR abs({_ratio('rpm')}) > 0.10 OR abs({_ratio('cpm')}) > 0.10)
    AS has_significant_delta
FROM pv WHERE variant_count >= 2
"""

FLAG_ONSET_DATES_SQL = f"""
SELECT report_type, test_key, MIN(as_of_date) FILTER (WHERE has_significant_delta) AS first_flagged,
  COUNT(*) AS days_observed, COUNT(*) FILTER (WHERE has_significant_delta) AS flagged_days,
  first(has_significant_delta ORDER BY as_of_date DESC) AS flagged_at_end
FROM ({CUMULATIVE_TEST_DELTAS_SQL}) c
GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE has_significant_delta) > 0
"""

VARIANT_DAILY_TREND_SQL = f"""
WITH parsed AS (SELECT * FROM ({PARSED_FACTS_SQL}) p WHERE test_key IS NOT NULL AND variant_label IS NOT NULL),
q AS (SELECT report_type, test_key, variant_label FROM parsed GROUP BY 1, 2, 3 HAVING MAX(imps) > 10000),
d AS (SELECT report_type, test_key, variant_label, date, COUNT(*) AS rows, SUM(imps) AS imps,
        SUM(ctr) AS s_ctr, COUNT(ctr) AS n_ctr, SUM(rpm) AS s_rpm, COUNT(rpm) AS n_rpm,
        SUM(cpm) AS s_cpm, COUNT(cpm) AS n_cpm
      FROM parsed JOIN q USING (report_type, test_key, variant_label)
      WHERE date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT report_type, test_key, variant_label, date, rows, imps,
  s_ctr / n_ctr AS avg_ctr, s_rpm / n_rpm AS avg_rpm, s_cpm / n_cpm AS avg_cpm,
  SUM(s_ctr) OVER w / SUM(n_ctr) OVER w AS trailing_ctr,
  SUM(s_rpm) OVER w / SUM(n_rpm) OVER w AS trailing_rpm,
  SUM(s_cpm) OVER w / SUM(n_cpm) OVER w AS trailing_cpm,
  COUNT(*) OVER w AS trailing_days
FROM d
WINDOW w AS (PARTITION BY report_type, test_key, variant_label ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

DELTA_CONFIDENCE_INTERVALS_SQL = f"""
WITH r AS ({_TEST_ROWS_SQL}),
m AS (SELECT report_type, test_key, variant_label, metric, COUNT(v) AS n, AVG(v) AS mean, VAR_SAMP(v) AS var
      FROM (SELECT report_type, test_key, variant_label, 'ctr' AS metric, ctr AS v FROM r
            UNION ALL SELECT report_type, test_key, variant_label, 'rpm', rpm FROM r
            UNION ALL SELECT report_type, test_key, variant_label, 'cpm', cpm FROM r) x
      WHERE variant_label IN ('default', 'active') GROUP BY 1, 2, 3, 4),
p AS (SELECT report_type, test_key, metric,
        MAX(n) FILTER (WHERE variant_label = 'default') AS default_rows,
        MAX(n) FILTER (WHERE variant_label = 'active') AS active_rows,
        MAX(mean) FILTER (WHERE variant_label = 'default') AS default_mean,
        MAX(mean) FILTER (WHERE variant_label = 'active') AS active_mean,
        MAX(var) FILTER (WHERE variant_label = 'default') AS vd,
        MAX(var) FILTER (WHERE variant_label = 'active') AS va
      FROM m GROUP BY 1, 2, 3),
s AS (SELECT *, active_mean - default_mean AS diff, sqrt(va / active_rows + vd / default_rows) AS se FROM p)
SELECT report_type, test_key, metric, default_rows, active_rows, default_mean, active_mean,
  CASE WHEN default_mean <> 0 THEN diff / default_mean * 100 END AS delta_pct,
  CASE WHEN default_mean <> 0 THEN (diff - 1.959963984540054 * se) / default_mean * 100 END AS ci_low_pct,
  CASE WHEN default_mean <> 0 THEN (diff + 1.959963984540054 * se) / default_mean * 100 END AS ci_high_pct,
  (diff - 1.959963984540054 * se > 0 OR diff + 1.959963984540054 * se < 0) AS excludes_zero
FROM s
"""
