"""Reference SQL (DuckDB dialect) for the verdict table checks and views."""

VALIDATE_COMPANY_FLAGS_SQL = """
WITH f AS (SELECT *, count(*) OVER (PARTITION BY phone_number, type) AS k FROM company_flags)
SELECT phone_number, type, 'null_phone' AS rule FROM f WHERE phone_number IS NULL
UNION ALL SELECT phone_number, type, 'bad_phone' FROM f WHERE phone_number <= 0
UNION ALL SELECT phone_number, type, 'bad_type' FROM f
  WHERE type IS NULL OR type NOT IN ('ban', 'tag', 'incoming_call', 'moderation', 'contacts')
UNION ALL SELECT phone_number, type, 'bad_status' FROM f WHERE status IS NULL OR status NOT IN (0, 1)
UNION ALL SELECT phone_number, type, 'null_updated_at' FROM f WHERE updated_at IS NULL
UNION ALL SELECT phone_number, type, 'duplicate_key' FROM f WHERE k > 1
"""

FLAG_TYPE_MATRIX_SQL = """
SELECT phone_number,
       CAST(max(status) FILTER (WHERE type = 'contacts') AS INTEGER) AS contacts,
       CAST(max(status) FILTER (WHERE type = 'ban') AS INTEGER) AS ban,
       CAST(max(status) FILTER (WHERE type = 'tag') AS INTEGER) AS tag,
       CAST(max(status) FILTER (WHERE type = 'incoming_call') AS INTEGER) AS incoming_call,
       CAST(max(status) FILTER (WHERE type = 'moderation') AS INTEGER) AS moderation,
       CAST(count(DISTINCT type) AS INTEGER) AS n_types,
       CAST(count(DISTINCT CASE WHEN status = 1 THEN type END) AS INTEGER) AS n_positive
FROM company_flags GROUP BY phone_number
"""

STALE_COMPANY_FLAGS_SQL = """
SELECT f.phone_number, f.status, f.updated_at, n.newest_at
FROM company_flags f
JOIN (SELECT number, max(created_at) AS newest_at FROM contact_entries GROUP BY number) n
  ON f.phone_number = n.number
WHERE f.type = 'contacts' AND f.updated_at < timezone('UTC', n.newest_at)
"""

FOLD_COMMITTED_BATCHES_SQL = """
WITH last AS (
  SELECT phone_number, status, committed_at AT TIME ZONE 'UTC' AS updated_at
  FROM batch_verdicts JOIN batch_commits USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY committed_at DESC, batch_id DESC) = 1
)
SELECT f.phone_number, f.type, f.status, f.updated_at
FROM company_flags f LEFT JOIN last l ON l.phone_number = f.phone_number AND f.type = 'contacts'
WHERE l.phone_number IS NULL OR f.updated_at > l.updated_at
UNION ALL
SELECT phone_number, 'contacts', status, updated_at
FROM last l
WHERE NOT EXISTS (SELECT 1 FROM company_flags f WHERE f.phone_number = l.phone_number AND f.type = 'contacts' AND f.updated_at > l.updated_at)
"""
