"""Reference SQL (DuckDB dialect) stating what the mail selection jobs return.

The statements read the view ``mail_messages`` with the default parameters:
sender 'reports@adstats.example', as_of 2026-07-01, lookback 2 days, ten threads.
"""

_WS = r"[\t\n\x{0B}\f\r\x{85}\pZ]"

_SENDER_KEY = f"lower(regexp_replace(sender, '^{_WS}+|{_WS}+$', '', 'g'))"

FILTER_REPORT_MESSAGES_SQL = f"""
SELECT * FROM mail_messages
WHERE {_SENDER_KEY} = 'reports@adstats.example'
  AND len(list_filter(parts, lambda p: p.attachment_id IS NOT NULL AND p.attachment_id <> '')) > 0
  AND CAST(timezone('UTC', received_at) AS DATE) >= DATE '2026-06-29'
"""

_RANKED_THREADS_SQL = f"""
SELECT thread_id, last_matched_at,
  CAST(row_number() OVER (ORDER BY last_matched_at DESC, thread_id) AS INTEGER) AS rank
FROM (SELECT thread_id, max(received_at) AS last_matched_at FROM ({FILTER_REPORT_MESSAGES_SQL}) m GROUP BY 1) t
"""

LIMIT_THREADS_SQL = f"SELECT * FROM ({_RANKED_THREADS_SQL}) r WHERE rank <= 10"

THREAD_BACKLOG_SQL = f"SELECT * FROM ({_RANKED_THREADS_SQL}) r WHERE rank > 10"

EXPAND_THREADS_SQL = f"""
SELECT * FROM mail_messages WHERE thread_id IN (SELECT thread_id FROM ({LIMIT_THREADS_SQL}) l)
"""

_PARTS_SQL = """
SELECT thread_id, message_id, position, received_at, sender, CAST(i - 1 AS INTEGER) AS part_no,
  parts[i].filename AS filename, parts[i].attachment_id AS attachment_id,
  (list_filter(headers, lambda h: h.name = 'Subject'))[1].value AS subject
FROM (SELECT *, generate_subscripts(parts, 1) AS i FROM mail_messages) e
WHERE parts[i].filename IS NOT NULL AND parts[i].attachment_id IS NOT NULL AND parts[i].attachment_id <> ''
  AND (lower(parts[i].filename) LIKE '%.zip' OR lower(parts[i].filename) LIKE '%.csv')
"""

LIST_REPORT_ATTACHMENTS_SQL = f"""
SELECT thread_id, message_id, position, received_at, part_no, filename, attachment_id, subject FROM ({_PARTS_SQL}) p
"""

_TYPED_PARTS_SQL = f"""
SELECT *, CASE WHEN contains(s, 'media') THEN 'Media' WHEN contains(s, 'video') THEN 'Video'
               WHEN contains(s, 'content') THEN 'Content' END AS report_type
FROM (SELECT *, lower(filename) || ' ' || lower(coalesce(subject, '')) AS s FROM ({_PARTS_SQL}) p) x
"""

CLASSIFY_REPORT_TYPE_SQL = f"""
SELECT thread_id, message_id, position, received_at, part_no, filename, attachment_id, subject, report_type
FROM ({_TYPED_PARTS_SQL}) t WHERE report_type IS NOT NULL
"""

SENDER_REPORT_INVENTORY_SQL = f"""
SELECT {_SENDER_KEY} AS sender_key, CAST(timezone('UTC', received_at) AS DATE) AS day, report_type,
  COUNT(DISTINCT message_id) AS messages, COUNT(DISTINCT (message_id, part_no)) AS parts
FROM ({_TYPED_PARTS_SQL}) t WHERE report_type IS NOT NULL
GROUP BY 1, 2, 3
"""
