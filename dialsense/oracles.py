"""Reference SQL by job name: DuckDB queries over the tables registered under their names.

They state what a job returns in a second engine and a different wording; tests compare
each job's result with its query. Jobs whose result SQL cannot state exactly (streams,
sketches, seeded shuffles, language detection) have none.
"""

from dialsense.operators import contacts_sql as C
from dialsense.operators import corpus_sql as K
from dialsense.operators import history_sql as H
from dialsense.operators import sinks_sql as S
from dialsense.operators import tagging_sql as T
from dialsense.plans import classify_sql as P

ORACLE_SQL = {
    "current_contacts": C.CURRENT_CONTACTS_SQL,
    "name_variants": C.NAME_VARIANTS_SQL,
    "latest_per_profile": C.LATEST_PER_PROFILE_SQL,
    "flag_anonymous": C.FLAG_ANONYMOUS_SQL,
    "variant_counts": C.VARIANT_COUNTS_SQL,
    "rank_variants": C.RANK_VARIANTS_SQL,
    "duplicate_contact_rows": C.DUPLICATE_CONTACT_ROWS_SQL,
    "shard_load_report": C.SHARD_LOAD_REPORT_SQL,
    "hot_numbers_topk": C.HOT_NUMBERS_TOPK_SQL,
    "full_name": C.FULL_NAME_SQL,
    "run_counts": H.RUN_COUNTS_SQL,
    "refresh_gate": H.REFRESH_GATE_SQL,
    "blocked_numbers_report": H.BLOCKED_NUMBERS_REPORT_SQL,
    "variant_drift_report": H.VARIANT_DRIFT_REPORT_SQL,
    "validate_company_flags": S.VALIDATE_COMPANY_FLAGS_SQL,
    "fold_committed_batches": S.FOLD_COMMITTED_BATCHES_SQL,
    "flag_type_matrix": S.FLAG_TYPE_MATRIX_SQL,
    "stale_company_flags": S.STALE_COMPANY_FLAGS_SQL,
    "route_models": T.ROUTE_MODELS_SQL,
    "language_route_mix": T.LANGUAGE_ROUTE_MIX_SQL,
    "normalize_names": P.NORMALIZE_NAMES_SQL,
    "strip_punctuation": P.STRIP_PUNCTUATION_SQL,
    "distinct_name_texts": P.DISTINCT_NAME_TEXTS_SQL,
    "tag_tokens_lexicon": P.TAG_TOKENS_LEXICON_SQL,
    "vote_tags": P.VOTE_TAGS_SQL,
    "attach_labels": P.ATTACH_LABELS_SQL,
    "class_weights": P.CLASS_WEIGHTS_SQL,
    "classify_all_numbers": P.CLASSIFY_ALL_NUMBERS_SQL,
    "winning_class": P.WINNING_CLASS_SQL,
    "tie_verdicts": P.TIE_VERDICTS_SQL,
    "verdict_class_report": P.VERDICT_CLASS_REPORT_SQL,
    "label_display_names": P.LABEL_DISPLAY_NAMES_SQL,
    "company_share_by_shard": P.COMPANY_SHARE_BY_SHARD_SQL,
    "verdict_changes": P.VERDICT_CHANGES_SQL,
    "backfill_company_flags": P.BACKFILL_COMPANY_FLAGS_SQL,
    "lexicon_coverage": P.LEXICON_COVERAGE_SQL,
    "normalize_documents": P.NORMALIZE_DOCUMENTS_SQL,
    "tokenize_names": P.TOKENIZE_NAMES_SQL,
    "token_table": P.TOKEN_TABLE_SQL,
    "title_case_tokens": P.TITLE_CASE_TOKENS_SQL,
    "classify_texts": P.CLASSIFY_TEXTS_SQL,
    "tag_by_declared_route": P.TAG_BY_DECLARED_ROUTE_SQL,
    "read_conll": K.READ_CONLL_SQL,
    "corpus_tag_stats": K.CORPUS_TAG_STATS_SQL,
    "invalid_tag_sequences": K.INVALID_TAG_SEQUENCES_SQL,
    "fit_tag_vocab": K.FIT_TAG_VOCAB_SQL,
    "tagger_output_alignment": K.TAGGER_OUTPUT_ALIGNMENT_SQL,
}
