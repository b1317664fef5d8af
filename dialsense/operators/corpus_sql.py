"""Reference SQL (DuckDB dialect) for the corpus jobs: one window per file, as a file reader would."""

_WS = r"\p{Z}\x{9}-\x{D}\x{1C}-\x{1F}\x{85}"

READ_CONLL_SQL = rf"""
WITH l AS (
  SELECT corpus, split, file_name, line_no,
         regexp_extract_all(regexp_replace(line, '[{_WS}]+$', ''), '[^ \t]+') AS f
  FROM conll_lines),
b AS (SELECT *, (len(f) = 0 OR f[1] = '-DOCSTART-') AS boundary FROM l),
s AS (SELECT *, (NOT boundary AND coalesce(lag(boundary) OVER (PARTITION BY file_name ORDER BY line_no), true)) AS start
      FROM b),
n AS (SELECT *, sum(CASE WHEN start THEN 1 ELSE 0 END)
                  OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS sentence_no FROM s)
SELECT corpus, split, file_name, CAST(sentence_no AS INTEGER) AS sentence_no,
       list(f[1] ORDER BY line_no) AS tokens, list(f[-1] ORDER BY line_no) AS tags
FROM n WHERE NOT boundary AND len(f) > 1
GROUP BY corpus, split, file_name, sentence_no
"""

_TOKENS = f"""
SELECT c.corpus, c.split, c.file_name, c.sentence_no, u.pos - 1 AS pos, c.tags[u.pos] AS tag
FROM ({READ_CONLL_SQL}) c, LATERAL (SELECT unnest(generate_series(1, len(c.tags))) AS pos) u
"""

CORPUS_TAG_STATS_SQL = f"""
WITH t AS ({_TOKENS})
SELECT corpus, split, tag, count(*) AS n_tokens, count(DISTINCT file_name || '/' || sentence_no) AS n_sentences
FROM t GROUP BY corpus, split, tag
"""

INVALID_TAG_SEQUENCES_SQL = f"""
WITH t AS ({_TOKENS}),
p AS (SELECT *, lag(tag) OVER (PARTITION BY file_name, sentence_no ORDER BY pos) AS prev FROM t)
SELECT file_name, sentence_no, CAST(pos AS INTEGER) AS pos, tag FROM p
WHERE tag LIKE 'I-%' AND (prev IS NULL OR (prev <> 'B-' || substring(tag, 3) AND prev <> tag))
"""

FIT_TAG_VOCAB_SQL = f"""
WITH t AS ({_TOKENS}),
f AS (SELECT corpus, tag, count(*) AS freq FROM t WHERE split = 'train' GROUP BY corpus, tag),
o AS (SELECT DISTINCT corpus, 'O' AS tag, CAST(0 AS BIGINT) AS freq FROM ({READ_CONLL_SQL}) c
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.corpus = c.corpus AND f.tag = 'O')),
v AS (SELECT * FROM f UNION ALL SELECT * FROM o)
SELECT corpus, tag, CAST(row_number() OVER (PARTITION BY corpus ORDER BY freq DESC, tag ASC) - 1 AS INTEGER) AS tag_id,
       freq
FROM v
"""

TAGGER_OUTPUT_ALIGNMENT_SQL = f"""
WITH g AS ({READ_CONLL_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY model, file_name, sentence_no ORDER BY output_id) AS rn
      FROM tagger_outputs)
SELECT o.output_id,
       CASE WHEN g.tokens IS NULL THEN 'no_sentence'
            WHEN o.pred IS NULL THEN 'null_pred'
            WHEN len(o.pred) <> len(o.tokens) THEN 'length_mismatch'
            WHEN len(o.tokens) < len(g.tokens) AND g.tokens[1:len(o.tokens)] = o.tokens THEN 'truncated'
            WHEN o.tokens <> g.tokens THEN 'token_mismatch'
            WHEN o.rn > 1 THEN 'duplicate'
            ELSE 'ok' END AS status
FROM o LEFT JOIN g ON o.file_name = g.file_name AND o.sentence_no = g.sentence_no
"""
