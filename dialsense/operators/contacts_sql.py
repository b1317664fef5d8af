"""Reference SQL (DuckDB dialect) stating the results of the contact operators.

Each constant is a complete query over tables registered under their stored names. They are
worded differently from the Spark plans (a join against per-owner maxima instead of a
window, windows instead of aggregates), so agreement is a second opinion.
"""

# Current entries: anonymous rows plus each owner's rows at their newest non-NULL time.
CURRENT_CONTACTS_SQL = """
SELECT c.number, c.first_name, c.last_name, c.name_hash, c.profile_id, c.created_at
FROM contact_entries c
LEFT JOIN (SELECT number, profile_id, max(created_at) AS latest
           FROM contact_entries WHERE profile_id <> 0 GROUP BY number, profile_id) l
  ON c.number = l.number AND c.profile_id = l.profile_id
WHERE c.profile_id IS NULL OR c.profile_id = 0 OR c.created_at = l.latest
"""

# Name variants: one row per (number, name_hash), smallest name pair with NULLs first.
NAME_VARIANTS_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
r AS (
  SELECT number, name_hash, first_name, last_name,
         count(*) OVER (PARTITION BY number, name_hash) AS count,
         row_number() OVER (PARTITION BY number, name_hash
                            ORDER BY first_name ASC NULLS FIRST, last_name ASC NULLS FIRST) AS rn
  FROM cur)
SELECT number, name_hash, first_name, last_name, count FROM r WHERE rn = 1
"""

LATEST_PER_PROFILE_SQL = """
SELECT number, profile_id, max(created_at) AS latest_at, count(*) AS n_rows
FROM contact_entries WHERE profile_id <> 0 GROUP BY number, profile_id
"""

FLAG_ANONYMOUS_SQL = """
SELECT number, first_name, last_name, name_hash, profile_id, created_at,
       (profile_id IS NULL OR profile_id = 0) AS is_anonymous
FROM contact_entries
"""

VARIANT_COUNTS_SQL = f"""
WITH v AS ({NAME_VARIANTS_SQL})
SELECT number, count(*) AS n_variants, sum(count) AS n_rows FROM v GROUP BY number
"""

RANK_VARIANTS_SQL = f"""
WITH v AS ({NAME_VARIANTS_SQL})
SELECT number, name_hash, count,
       CAST(row_number() OVER (PARTITION BY number ORDER BY count DESC, name_hash ASC NULLS FIRST) AS INTEGER) AS rank
FROM v
"""

DUPLICATE_CONTACT_ROWS_SQL = """
SELECT number, first_name, last_name, name_hash, profile_id, created_at, count(*) AS n_copies
FROM contact_entries
GROUP BY number, first_name, last_name, name_hash, profile_id, created_at
HAVING count(*) > 1
"""

SHARD_LOAD_REPORT_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
s AS (SELECT number, count(*) AS n FROM contact_entries GROUP BY number),
c AS (SELECT number, count(*) AS n FROM cur GROUP BY number)
SELECT left(CAST(s.number AS VARCHAR), 5) AS shard, sum(s.n) AS n_rows, coalesce(sum(c.n), 0) AS n_current,
       count(*) AS n_numbers, first(s.number ORDER BY s.n DESC, s.number ASC) AS top_number, max(s.n) AS top_rows
FROM s LEFT JOIN c ON s.number = c.number
GROUP BY 1
"""

HOT_NUMBERS_TOPK_SQL = f"""
WITH cur AS ({CURRENT_CONTACTS_SQL}),
v AS ({NAME_VARIANTS_SQL}),
s AS (SELECT number, count(*) AS n_rows FROM contact_entries GROUP BY number),
ranked AS (SELECT number, n_rows, row_number() OVER (ORDER BY n_rows DESC, number ASC) AS rank FROM s)
SELECT CAST(r.rank AS INTEGER) AS rank, r.number, r.n_rows,
       (SELECT count(*) FROM cur WHERE cur.number = r.number) AS n_current,
       (SELECT count(*) FROM v WHERE v.number = r.number) AS n_variants
FROM ranked r WHERE r.rank <= 20
"""

FULL_NAME_SQL = f"""
WITH v AS ({NAME_VARIANTS_SQL})
SELECT number, name_hash, first_name || ' ' || last_name AS text FROM v
"""
