"""Fixed schemas of every stored table. Tables are read with these, never inferred."""

from pyspark.sql import types as T

CONTACTS = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("name_hash", T.StringType()),
    T.StructField("profile_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

RUN_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("phone_number", T.LongType()),
])

COMPANY_FLAGS = T.StructType([
    T.StructField("phone_number", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

MODEL_ROUTES = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("model", T.StringType()),
])

TAG_LEXICON = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("token", T.StringType()),
    T.StructField("tag", T.StringType()),
])

CONLL_LINES = T.StructType([
    T.StructField("corpus", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TAGGER_OUTPUTS = T.StructType([
    T.StructField("output_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("sentence_no", T.IntegerType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("pred", T.ArrayType(T.StringType())),
])

LANG_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

# Run-log rows this package appends; the stored history keeps its own columns.
NEW_RUN_LOG = T.StructType([
    T.StructField("phone_number", T.LongType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("run_seq", T.LongType()),
])

BATCH_VERDICTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("phone_number", T.LongType()),
    T.StructField("status", T.IntegerType()),
])

BATCH_COMMITS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

TABLES = {
    "contact_entries": CONTACTS,
    "number_requests": REQUESTS,
    "conversion_log": RUN_LOG,
    "company_flags": COMPANY_FLAGS,
    "model_routes": MODEL_ROUTES,
    "tag_lexicon": TAG_LEXICON,
    "conll_lines": CONLL_LINES,
    "tagger_outputs": TAGGER_OUTPUTS,
    "lang_samples": LANG_SAMPLES,
    "documents": DOCUMENTS,
    "batch_verdicts": BATCH_VERDICTS,
    "batch_commits": BATCH_COMMITS,
}

# Verdict sources of the verdict table, in the order its enum declares them.
FLAG_TYPES = ("ban", "tag", "incoming_call", "moderation", "contacts")
