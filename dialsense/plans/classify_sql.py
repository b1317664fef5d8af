"""Reference SQL (DuckDB dialect) for name normalisation, tagging and verdicts.

The normalisation is spelled with RE2 classes and list lambdas: delete all but letters,
digits, '_' and white space; split on white space; split the six contraction words after
their third letter; title-case each run of cased letters (word-initial 'ß' becomes 'Ss',
as Unicode title-casing does).
"""

from dialsense.operators.contacts_sql import NAME_VARIANTS_SQL

_WS = r"\p{Z}\x{9}-\x{D}\x{1C}-\x{1F}\x{85}"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _tokens(raw: str) -> str:
    """SQL list of normalised tokens of the text expression ``raw`` (NULL counts as 'fillna')."""
    cleaned = rf"regexp_replace(lower(coalesce({raw}, 'fillna')), '[^\p{{L}}\p{{N}}_{_WS}]', '', 'g')"
    words = rf"regexp_extract_all({cleaned}, '[^{_WS}]+')"
    split = ("flatten(list_transform(" + words + ", lambda w: CASE WHEN w IN ('cannot', 'gimme', 'gonna', 'gotta', "
             "'lemme', 'wanna') THEN [substring(w, 1, 3), substring(w, 4)] ELSE [w] END))")
    run_case = (rf"CASE WHEN regexp_matches(r, '^[{_CASED}]') THEN "
                "(CASE WHEN substring(r, 1, 1) = 'ß' THEN 'Ss' ELSE upper(substring(r, 1, 1)) END) "
                "|| lower(substring(r, 2)) ELSE r END")
    title = rf"array_to_string(list_transform(regexp_extract_all(t, '[{_CASED}]+|[^{_CASED}]+'), lambda r: {run_case}), '')"
    return f"list_transform({split}, lambda t: {title})"


def normalized_text_sql(raw: str) -> str:
    """SQL expression: the normalised text of the text expression ``raw``."""
    return f"array_to_string({_tokens(raw)}, ' ')"


# Normalised text per variant.
NORMALIZE_NAMES_SQL = f"""
WITH v AS ({NAME_VARIANTS_SQL})
SELECT number, name_hash, count, {normalized_text_sql("first_name || ' ' || last_name")} AS text FROM v
"""

STRIP_PUNCTUATION_SQL = rf"""
WITH v AS ({NAME_VARIANTS_SQL})
SELECT number, name_hash,
       regexp_replace(lower(coalesce(first_name || ' ' || last_name, 'fillna')), '[^\p{{L}}\p{{N}}_{_WS}]', '', 'g') AS text
FROM v
"""

DISTINCT_NAME_TEXTS_SQL = f"""
WITH t AS ({NORMALIZE_NAMES_SQL})
SELECT text, count(*) AS n_variants, count(DISTINCT number) AS n_numbers, sum(count) AS n_rows FROM t GROUP BY text
"""

# Token tags of each distinct text with the default model's lexicon, as ordered lists.
TAG_TOKENS_LEXICON_SQL = f"""
WITH t AS (SELECT DISTINCT text FROM ({NORMALIZE_NAMES_SQL})),
lex AS (SELECT map_from_entries(list(struct_pack(k := token, v := tag))) AS m
        FROM (SELECT DISTINCT token, tag FROM tag_lexicon WHERE model = 'ner_ontonotes_bert_mult'))
SELECT text, toks AS tokens, list_transform(toks, lambda x: coalesce(lex.m[x], 'O')) AS tags
FROM (SELECT text, CASE WHEN text = '' THEN []::VARCHAR[] ELSE string_split(text, ' ') END AS toks FROM t), lex
"""

_VOTE = """CASE WHEN p >= o AND p >= n - p - o THEN 'person' WHEN o >= n - p - o THEN 'org' ELSE 'other' END"""

VOTE_TAGS_SQL = f"""
WITH t AS ({TAG_TOKENS_LEXICON_SQL}),
c AS (SELECT text, len(list_filter(tags, lambda x: contains(x, 'PER'))) AS p,
             len(list_filter(tags, lambda x: NOT contains(x, 'PER') AND contains(x, 'ORG'))) AS o, len(tags) AS n FROM t)
SELECT text, {_VOTE} AS label FROM c
"""

# Variants with their label: texts joined to per-text votes.
ATTACH_LABELS_SQL = f"""
WITH t AS ({NORMALIZE_NAMES_SQL}), l AS ({VOTE_TAGS_SQL})
SELECT t.number, t.name_hash, t.count, t.text, l.label FROM t JOIN l ON t.text = l.text
"""

CLASS_WEIGHTS_SQL = f"""
WITH a AS ({ATTACH_LABELS_SQL})
SELECT number, label, sum(count) AS weight FROM a GROUP BY number, label
"""

_WINNER = """CASE WHEN wo = greatest(wp, wo, wx) THEN 'org' WHEN wx = greatest(wp, wo, wx) THEN 'other' ELSE 'person' END"""

CLASSIFY_ALL_NUMBERS_SQL = f"""
WITH a AS ({ATTACH_LABELS_SQL}),
w AS (SELECT number, count(*) AS n_variants,
             sum(CASE WHEN label = 'person' THEN count ELSE 0 END) AS wp,
             sum(CASE WHEN label = 'org' THEN count ELSE 0 END) AS wo,
             sum(CASE WHEN label = 'other' THEN count ELSE 0 END) AS wx
      FROM a GROUP BY number)
SELECT number, n_variants, {_WINNER} AS label, greatest(wp, wo, wx) AS weight,
       CAST(({_WINNER}) = 'org' AND greatest(wp, wo, wx) >= 5 AS INTEGER) AS status
FROM w
"""

WINNING_CLASS_SQL = f"""
WITH cw AS ({CLASS_WEIGHTS_SQL}),
w AS (SELECT number, sum(weight) AS total,
             sum(CASE WHEN label = 'person' THEN weight ELSE 0 END) AS wp,
             sum(CASE WHEN label = 'org' THEN weight ELSE 0 END) AS wo,
             sum(CASE WHEN label = 'other' THEN weight ELSE 0 END) AS wx FROM cw GROUP BY number)
SELECT number, {_WINNER} AS label, greatest(wp, wo, wx) AS weight, total FROM w
"""

TIE_VERDICTS_SQL = f"""
WITH v AS ({CLASSIFY_ALL_NUMBERS_SQL}), cw AS ({CLASS_WEIGHTS_SQL}),
t AS (SELECT v.number, list_sort(list(cw.label) FILTER (WHERE cw.label <> v.label)) AS tied_with, count(*) AS k
      FROM v JOIN cw ON v.number = cw.number AND cw.weight = v.weight GROUP BY v.number)
SELECT v.number, v.label, t.tied_with, v.weight, v.status FROM v JOIN t ON v.number = t.number WHERE t.k > 1
"""

VERDICT_CLASS_REPORT_SQL = f"""
WITH v AS ({CLASSIFY_ALL_NUMBERS_SQL}), tv AS ({TIE_VERDICTS_SQL}),
labels AS (SELECT * FROM (VALUES ('person'), ('org'), ('other')) AS x(label))
SELECT labels.label,
       (SELECT count(*) FROM v WHERE v.label = labels.label) AS n_numbers,
       (SELECT count(*) FROM v WHERE v.label = labels.label AND v.status = 1) AS n_companies,
       (SELECT count(*) FROM tv WHERE tv.label = labels.label) AS n_ties
FROM labels
"""

LABEL_DISPLAY_NAMES_SQL = f"""
WITH v AS ({CLASSIFY_ALL_NUMBERS_SQL})
SELECT number, label,
       CAST(CASE label WHEN 'person' THEN 0 WHEN 'org' THEN 1 ELSE 2 END AS INTEGER) AS class_id,
       CASE label WHEN 'person' THEN 'Физическое Лицо' WHEN 'org' THEN 'Юридическое Лицо' ELSE 'Остальные' END
         AS class_name
FROM v
"""

COMPANY_SHARE_BY_SHARD_SQL = f"""
WITH v AS ({CLASSIFY_ALL_NUMBERS_SQL})
SELECT left(CAST(number AS VARCHAR), 5) AS shard, count(*) AS n_numbers, sum(status) AS n_companies,
       sum(status) * 1.0 / count(*) AS share
FROM v GROUP BY 1
"""

VERDICT_CHANGES_SQL = f"""
WITH v AS ({CLASSIFY_ALL_NUMBERS_SQL}),
f AS (SELECT phone_number AS number, status FROM company_flags WHERE type = 'contacts')
SELECT coalesce(f.number, v.number) AS number, f.status AS old_status, v.status AS new_status,
       CASE WHEN f.status IS NULL THEN 'new' WHEN v.status IS NULL THEN 'no_verdict'
            WHEN f.status = v.status THEN 'same' WHEN v.status = 1 THEN 'to_1' ELSE 'to_0' END AS change
FROM f FULL OUTER JOIN v ON f.number = v.number
"""

BACKFILL_COMPANY_FLAGS_SQL = f"""
WITH v AS ({CLASSIFY_ALL_NUMBERS_SQL})
SELECT phone_number, type, status, updated_at FROM company_flags f
WHERE NOT (type = 'contacts' AND phone_number IN (SELECT number FROM v))
UNION ALL
SELECT number, 'contacts', status, TIMESTAMP '2025-03-10 00:00:00' FROM v
"""

LEXICON_COVERAGE_SQL = f"""
WITH d AS ({DISTINCT_NAME_TEXTS_SQL}),
tok AS (SELECT unnest(CASE WHEN text = '' THEN []::VARCHAR[] ELSE string_split(text, ' ') END) AS token, n_rows FROM d),
w AS (SELECT token, sum(n_rows) AS w FROM tok GROUP BY token),
lex AS (SELECT DISTINCT model, token FROM tag_lexicon),
total AS (SELECT coalesce(sum(w), 0) AS n FROM w)
SELECT m.model, total.n AS n_tokens,
       coalesce((SELECT sum(w.w) FROM lex JOIN w ON lex.token = w.token WHERE lex.model = m.model), 0) AS n_known,
       CASE WHEN total.n > 0 THEN coalesce((SELECT sum(w.w) FROM lex JOIN w ON lex.token = w.token
                                            WHERE lex.model = m.model), 0) * 1.0 / total.n END AS coverage
FROM (SELECT DISTINCT model FROM tag_lexicon) m, total
"""

NORMALIZE_DOCUMENTS_SQL = f"""
SELECT doc_id, array_to_string(toks, ' ') AS norm, CAST(len(toks) AS INTEGER) AS n_tokens
FROM (SELECT doc_id, {_tokens("text")} AS toks FROM documents)
"""


def _cleaned(raw: str) -> str:
    return rf"regexp_replace(lower(coalesce({raw}, 'fillna')), '[^\p{{L}}\p{{N}}_{_WS}]', '', 'g')"


def _split_tokens(raw: str) -> str:
    words = rf"regexp_extract_all({_cleaned(raw)}, '[^{_WS}]+')"
    return ("flatten(list_transform(" + words + ", lambda w: CASE WHEN w IN ('cannot', 'gimme', 'gonna', 'gotta', "
            "'lemme', 'wanna') THEN [substring(w, 1, 3), substring(w, 4)] ELSE [w] END))")


TOKENIZE_NAMES_SQL = f"""
WITH v AS ({NAME_VARIANTS_SQL})
SELECT number, name_hash, {_split_tokens("first_name || ' ' || last_name")} AS tokens FROM v
"""

TITLE_CASE_TOKENS_SQL = f"""
WITH v AS ({NAME_VARIANTS_SQL})
SELECT number, name_hash, {_tokens("first_name || ' ' || last_name")} AS tokens FROM v
"""

CLASSIFY_TEXTS_SQL = f"""
WITH t AS (SELECT sample_id AS id, {normalized_text_sql("text")} AS text FROM lang_samples),
lex AS (SELECT map_from_entries(list(struct_pack(k := token, v := tag))) AS m
        FROM (SELECT DISTINCT token, tag FROM tag_lexicon WHERE model = 'ner_ontonotes_bert_mult')),
tags AS (SELECT id, list_transform(CASE WHEN text = '' THEN []::VARCHAR[] ELSE string_split(text, ' ') END,
                                   lambda x: coalesce(lex.m[x], 'O')) AS tags FROM t, lex),
c AS (SELECT id, len(list_filter(tags, lambda x: contains(x, 'PER'))) AS p,
             len(list_filter(tags, lambda x: NOT contains(x, 'PER') AND contains(x, 'ORG'))) AS o, len(tags) AS n
      FROM tags)
SELECT id, {_VOTE} AS label FROM c
"""

TAG_BY_DECLARED_ROUTE_SQL = f"""
WITH t AS (SELECT s.sample_id, coalesce(r.model, 'ner_ontonotes_bert_mult') AS model,
                  {normalized_text_sql("s.text")} AS text
           FROM lang_samples s LEFT JOIN model_routes r ON s.lang = r.lang),
lex AS (SELECT model, map_from_entries(list(struct_pack(k := token, v := tag))) AS m
        FROM (SELECT DISTINCT model, token, tag FROM tag_lexicon) GROUP BY model),
tk AS (SELECT sample_id, model, CASE WHEN text = '' THEN []::VARCHAR[] ELSE string_split(text, ' ') END AS tokens
       FROM t)
SELECT tk.sample_id, tk.model, tk.tokens,
       list_transform(tk.tokens, lambda x: coalesce(lex.m[x], 'O')) AS tags
FROM tk LEFT JOIN lex ON tk.model = lex.model
"""

TOKEN_TABLE_SQL = f"""
WITH d AS (SELECT DISTINCT text FROM ({NORMALIZE_NAMES_SQL}) WHERE text <> ''),
t AS (SELECT d.text, u.i, string_split(d.text, ' ')[u.i] AS token, len(string_split(d.text, ' ')) AS n
      FROM d, LATERAL (SELECT unnest(generate_series(1, len(string_split(d.text, ' ')))) AS i) u),
o AS (SELECT *, coalesce(sum(length(token) + 1) OVER (PARTITION BY text ORDER BY i
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
      FROM t)
SELECT text, CAST(i - 1 AS INTEGER) AS pos, token, CAST(s AS INTEGER) AS start,
       CAST(s + length(token) AS INTEGER) AS "end", n > 512 AS too_long
FROM o
"""
