"""Reference SQL (DuckDB dialect) for model routing."""

ROUTE_MODELS_SQL = """
SELECT s.sample_id, s.lang, coalesce(r.model, 'ner_ontonotes_bert_mult') AS model
FROM lang_samples s LEFT JOIN model_routes r ON s.lang = r.lang
"""

LANGUAGE_ROUTE_MIX_SQL = f"""
WITH r AS ({ROUTE_MODELS_SQL})
SELECT model, count(*) AS n_rows, count(*) FILTER (WHERE lang IS NULL) AS n_null, count(DISTINCT lang) AS n_langs
FROM r GROUP BY model
"""
