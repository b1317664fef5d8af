"""Entry points: one function per job, taking a session and a folder of Parquet tables.

Each function reads the tables it needs with their fixed schemas, runs the job and returns
its result as a DataFrame (jobs that write tables also write them, under the session's
shared work folder). Parameters a job needs are module constants with the values the
service uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.functions.tags import vote_tags
from dialsense.functions.text import (clean_text, full_name as full_name_expr, normalize_name, normalize_text,
                                      normalized_tokens, split_spaces, title_tokens, word_tokens)
from dialsense.operators import contacts as C
from dialsense.operators import corpus as CO
from dialsense.operators import history as H
from dialsense.operators import language as L
from dialsense.operators import metrics as M
from dialsense.operators import name_tagger as NT
from dialsense.operators import sinks as S
from dialsense.operators import tagging as TG
from dialsense.plans import batch as B
from dialsense.plans import classify as P
from dialsense.plans import companies as CP
from dialsense.plans import reports as RP
from dialsense.plans import timeline as TL
from dialsense.schemas import CONTACTS, FLAG_TYPES
from dialsense.session import new_run_dir, saved, table_path
from dialsense.sources import requests as R
from dialsense.sources import shards as SH
from dialsense.sources.tables import check_every_file, check_schema, read_table, spread
from dialsense.streaming import requests as ST

LOOKUP_NUMBER = 78005550123
# Tables whose rows feed per-row text work straight from the scan.
TEXT_HEAVY = ("documents", "lang_samples", "number_requests")
NOW = dt.datetime(2025, 3, 10, 0, 0, 0)
DEFAULT_MODEL = TG.DEFAULT_MODEL
# Models whose verdicts are compared, by the column that shows them.
COMPARED_MODELS = {"mult_status": "ner_ontonotes_bert_mult", "ontonotes_status": "ner_ontonotes_bert",
                   "collection3_status": "ner_collection3_bert", "rus_status": "ner_rus_bert"}
# Column order of the verdict-source matrix.
MATRIX_TYPES = ("contacts",) + tuple(t for t in FLAG_TYPES if t != "contacts")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    table = read_table(spark, root, name)
    return spread(table) if name in TEXT_HEAVY else table


def _variants(spark, root):
    return C.name_variants(C.current_contacts(_t(spark, root, "contact_entries")))


def _verdicts(spark, root):
    return P.classify_numbers(_t(spark, root, "contact_entries"), _t(spark, root, "tag_lexicon"), DEFAULT_MODEL)


def _labelled(spark, root):
    return P.label_variants(_variants(spark, root), _t(spark, root, "tag_lexicon"), DEFAULT_MODEL)


def _decoded(spark, root):
    return R.decode_requests(_t(spark, root, "number_requests"))


def _shard_store(spark, root) -> str:
    return SH.shard_store(spark, table_path(root, "contact_entries"), _t(spark, root, "contact_entries"))


# ---------------------------------------------------------------- contacts

def flag_anonymous(spark, root):
    """Every contact row with an is_anonymous flag."""
    return C.flag_anonymous(_t(spark, root, "contact_entries"))


def latest_per_profile(spark, root):
    """Newest save time and row count per (number, known owner)."""
    return C.latest_per_profile(_t(spark, root, "contact_entries"))


def current_contacts(spark, root):
    """Anonymous rows plus each owner's newest rows."""
    return C.current_contacts(_t(spark, root, "contact_entries"))


def name_variants(spark, root):
    """Name variants per number with their row counts."""
    return _variants(spark, root)


def variant_counts(spark, root):
    """Variants and current rows per number."""
    return C.variant_counts(_variants(spark, root))


def rank_variants(spark, root):
    """Variants ranked by frequency within their number."""
    return C.rank_variants(_variants(spark, root))


def duplicate_contact_rows(spark, root):
    """Contact rows stored more than once."""
    return C.duplicate_rows(_t(spark, root, "contact_entries"))


def shard_load_report(spark, root):
    """Rows, current rows, numbers and busiest number per shard."""
    contacts = _t(spark, root, "contact_entries")
    return C.shard_load(contacts, C.current_contacts(contacts))


def hot_numbers_topk(spark, root):
    """The 20 numbers with most stored rows."""
    return C.hot_numbers(_t(spark, root, "contact_entries"), 20)


def contacts_schema_check(spark, root):
    """Problem counts of contact rows; bad rows are quarantined under the work folder."""
    path = table_path(root, "contact_entries")
    check_schema(spark.read.parquet(path).schema, CONTACTS, "contact_entries")
    check_every_file(spark, path, CONTACTS)
    contacts = spark.read.schema(CONTACTS).parquet(path)
    problems = F.array(
        F.when(F.col("number").isNull(), F.lit("null_number")),
        F.when((F.col("number") <= 0) | (F.col("number") > 999_999_999_999_999), F.lit("bad_number")),
        F.when(F.col("profile_id") < 0, F.lit("negative_profile")))
    flagged = contacts.withColumn("problems", F.filter(problems, lambda p: p.isNotNull()))
    flagged.where(F.size("problems") > 0).write.mode("overwrite").parquet(new_run_dir(spark, "contacts-quarantine"))
    exploded = flagged.select(F.explode(F.when(F.size("problems") == 0, F.array(F.lit("good")))
                                        .otherwise(F.col("problems"))).alias("problem"))
    counts = exploded.groupBy("problem").agg(F.count(F.lit(1)).alias("n_rows"))
    names = spark.createDataFrame([(p,) for p in ("null_number", "bad_number", "negative_profile", "good")],
                                  "problem string")
    return names.join(counts, "problem", "left").select("problem", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def write_contact_shards(spark, root):
    """Write contacts partitioned by shard; report rows and numbers per stored shard."""
    path = new_run_dir(spark, "contact-shards")
    SH.write_shards(_t(spark, root, "contact_entries"), path)
    stored = SH.read_shards(spark, path)
    return stored.groupBy("shard").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.countDistinct("number").alias("n_numbers"))


def lookup_number(spark, root):
    """Saved names of one number, read from its shard only."""
    store = _shard_store(spark, root)
    shard = str(LOOKUP_NUMBER)[:5]
    rows = SH.read_shards(spark, store, [shard]).where(F.col("number") == LOOKUP_NUMBER)
    return rows.select("first_name", "last_name", "name_hash")


def requested_contacts(spark, root):
    """Contact rows of numbers named by accepted requests, read from their shards only."""
    accepted = R.accepted_requests(_decoded(spark, root))
    store = _shard_store(spark, root)
    contacts = SH.read_shards(spark, store, SH.shards_of_numbers(accepted))
    return B.requested_contacts(contacts, accepted).select(*C.CONTACT_COLUMNS, "shard")


# ---------------------------------------------------------------- text

def full_name(spark, root):
    """First name, space, last name per variant."""
    return _variants(spark, root).select("number", "name_hash", full_name_expr("first_name", "last_name").alias("text"))


def strip_punctuation(spark, root):
    """Filled, lower-cased, punctuation-free full name per variant."""
    return _variants(spark, root).select("number", "name_hash",
                                         clean_text(full_name_expr("first_name", "last_name")).alias("text"))


def tokenize_names(spark, root):
    """Word tokens of each cleaned name."""
    cleaned = clean_text(full_name_expr("first_name", "last_name"))
    return _variants(spark, root).select("number", "name_hash", word_tokens(cleaned).alias("tokens"))


def title_case_tokens(spark, root):
    """Title-cased tokens of each cleaned name."""
    cleaned = clean_text(full_name_expr("first_name", "last_name"))
    return _variants(spark, root).select("number", "name_hash", title_tokens(word_tokens(cleaned)).alias("tokens"))


def normalize_names(spark, root):
    """The normalised text of every name variant."""
    return _variants(spark, root).select("number", "name_hash", "count",
                                         normalize_name("first_name", "last_name").alias("text"))


def normalize_documents(spark, root):
    """The name-cleaning chain over long free texts."""
    docs = _t(spark, root, "documents")
    return docs.select("doc_id", normalize_text(F.col("text")).alias("norm")).select(
        "doc_id", "norm", F.size(split_spaces(F.col("norm"))).cast("int").alias("n_tokens"))


def distinct_name_texts(spark, root):
    """Distinct normalised names with the variants, numbers and rows behind each."""
    texts = normalize_names(spark, root)
    return texts.groupBy("text").agg(F.count(F.lit(1)).alias("n_variants"),
                                     F.countDistinct("number").alias("n_numbers"),
                                     F.sum("count").alias("n_rows"))


def token_table(spark, root):
    """Positioned tokens of each distinct normalised name."""
    return TG.token_table(normalize_names(spark, root))


# ---------------------------------------------------------------- tagging and voting

def tag_tokens_lexicon(spark, root):
    """Tokens and lexicon tags of each distinct normalised name."""
    return TG.tag_texts(normalize_names(spark, root), _t(spark, root, "tag_lexicon"), DEFAULT_MODEL)


def vote_text_tags(spark, root):
    """Class of each distinct normalised name from its tags."""
    tagged = tag_tokens_lexicon(spark, root)
    return tagged.select("text", vote_tags(F.col("tags")).alias("label"))


def attach_labels(spark, root):
    """Each variant with its text and label."""
    return P.attach_labels(_variants(spark, root), _t(spark, root, "tag_lexicon"), DEFAULT_MODEL)


def class_weights(spark, root):
    """Summed weight per (number, class)."""
    return P.class_weights(_labelled(spark, root))


def winning_class(spark, root):
    """Top class, its weight and the total weight per number."""
    return P.winning_class(P.class_weights(_labelled(spark, root)))


def classify_all_numbers(spark, root):
    """Flagship: a company verdict for every saved number."""
    return _verdicts(spark, root)


def label_display_names(spark, root):
    """Class id and display name of each verdict."""
    return P.display_names(_verdicts(spark, root))


def tie_verdicts(spark, root):
    """Numbers decided by the tie order."""
    return P.tie_report(_labelled(spark, root))


def verdict_class_report(spark, root):
    """Numbers won, companies and ties per class."""
    return P.class_report(_labelled(spark, root))


def company_share_by_shard(spark, root):
    """Share of numbers judged companies per shard."""
    v = _verdicts(spark, root).withColumn("shard", C.shard_of(F.col("number")))
    return (v.groupBy("shard").agg(F.count(F.lit(1)).alias("n_numbers"), F.sum("status").cast("long").alias("n_companies"))
            .withColumn("share", F.col("n_companies") / F.col("n_numbers")))


def lookup_number_verdict(spark, root):
    """Verdict of one number computed from its own shard."""
    store = _shard_store(spark, root)
    shard = str(LOOKUP_NUMBER)[:5]
    rows = SH.read_shards(spark, store, [shard]).where(F.col("number") == LOOKUP_NUMBER).drop("shard")
    return P.classify_numbers(rows, _t(spark, root, "tag_lexicon"), DEFAULT_MODEL)


def classify_texts(spark, root):
    """Person / org / other for free texts."""
    samples = _t(spark, root, "lang_samples")
    return P.classify_texts(samples, _t(spark, root, "tag_lexicon"), DEFAULT_MODEL, "sample_id", "text")


def lexicon_coverage(spark, root):
    """Weighted share of contact-name tokens each model's lexicon knows."""
    texts = distinct_name_texts(spark, root)
    weights = (texts.select(F.explode(split_spaces(F.col("text"))).alias("token"), "n_rows")
               .groupBy("token").agg(F.sum("n_rows").alias("w")))
    weights = saved(weights, "token-weights")
    total = weights.agg(F.sum("w")).first()[0] or 0
    lexicon = TG.model_lexicon(_t(spark, root, "tag_lexicon"), None)
    known = lexicon.join(weights, "token").groupBy("model").agg(F.sum("w").alias("n_known"))
    models = lexicon.select("model").distinct()
    return (models.join(known, "model", "left")
            .select("model", F.lit(total).cast("long").alias("n_tokens"),
                    F.coalesce("n_known", F.lit(0)).cast("long").alias("n_known"))
            .withColumn("coverage", F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens"))))


# ---------------------------------------------------------------- requests and history

def decode_requests(spark, root):
    """Phone number and shard, or a rejection, per request row; rejects are quarantined."""
    decoded = R.decode_requests(_t(spark, root, "number_requests"), keep_body=True)
    R.rejected_requests(decoded).write.mode("overwrite").parquet(new_run_dir(spark, "rejected-requests"))
    return decoded.drop("body")


def reject_reason_summary(spark, root):
    """Rejected requests per first broken rule."""
    return R.reject_reason_summary(_decoded(spark, root))


def requests_per_number(spark, root):
    """Request pressure per accepted number."""
    return R.requests_per_number(_decoded(spark, root))


def run_counts(spark, root):
    """Past runs per number with the newest run's count."""
    return H.run_counts(_t(spark, root, "conversion_log"))


def _gate(spark, root):
    return H.refresh_gate(C.variant_counts(_variants(spark, root)), H.run_counts(_t(spark, root, "conversion_log")))


def refresh_gate(spark, root):
    """Whether each number's history lets it be classified again."""
    return _gate(spark, root)


def replay_gate(spark, root):
    """New runs each requested number gets from a batch of requests."""
    accepted = R.accepted_requests(_decoded(spark, root))
    return H.replay_gate(accepted, _gate(spark, root))


def blocked_numbers_report(spark, root):
    """Numbers whose gate is shut, and on which side of the band."""
    return H.blocked_numbers(_gate(spark, root), H.run_counts(_t(spark, root, "conversion_log")))


def variant_drift_report(spark, root):
    """Numbers whose variant count moved more than 15% since their last run."""
    return H.variant_drift(C.variant_counts(_variants(spark, root)), H.run_counts(_t(spark, root, "conversion_log")))


def append_run_log(spark, root):
    """The rows that a batch of all requests adds to the stored run log, appended under its batch id."""
    accepted = R.accepted_requests(_decoded(spark, root))
    rows = H.new_log_rows(H.replay_gate(accepted, _gate(spark, root)))
    flags = _t(spark, root, "company_flags")
    store = S.BatchStore(spark, new_run_dir(spark, "run-log"), _t(spark, root, "conversion_log"), flags)
    store.write_batch(0, rows, flags.limit(0))
    return store.new_runs().select("phone_number", "count", "run_seq")


# ---------------------------------------------------------------- verdict table

def classify_requested_numbers(spark, root):
    """Verdicts of the requested numbers only, read from their shards, without the gate."""
    accepted = R.accepted_requests(_decoded(spark, root))
    contacts = SH.read_shards(spark, _shard_store(spark, root), SH.shards_of_numbers(accepted))
    return B.classify_requested(accepted, contacts, _t(spark, root, "tag_lexicon"), DEFAULT_MODEL)


def upsert_company_flags(spark, root):
    """The verdict table after merging the requested numbers' verdicts."""
    batch = classify_requested_numbers(spark, root).where("has_contacts")
    merged = S.upsert_flags(_t(spark, root, "company_flags"), batch, NOW)
    out = new_run_dir(spark, "company-flags")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def backfill_company_flags(spark, root):
    """Verdicts of all numbers merged into the verdict table, written as a new table version."""
    merged = S.upsert_flags(_t(spark, root, "company_flags"), _verdicts(spark, root), NOW)
    out = new_run_dir(spark, "company-flags-backfill")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fold_committed_batches(spark, root):
    """The verdict table after all committed batches, published as a new version."""
    folded = S.fold_verdicts(_t(spark, root, "company_flags"), _t(spark, root, "batch_verdicts"), _t(spark, root, "batch_commits"))
    return S.publish(folded, new_run_dir(spark, "verdict-table"))


def lost_requests(spark, root):
    """Requests that were taken from the queue and never answered; each is queued again."""
    flags = _t(spark, root, "company_flags").where(F.col("type") == S.CONTACTS_TYPE)
    answered = flags.select(F.col("phone_number").alias("number"), "updated_at")
    lost = saved(H.lost_requests(R.accepted_requests(_decoded(spark, root)), _gate(spark, root), answered), "lost-requests")
    ST.requeue(lost, new_run_dir(spark, "requeued-requests"))
    return lost


def validate_company_flags(spark, root):
    """Every broken rule of every verdict-table row."""
    return S.validate_flags(_t(spark, root, "company_flags"))


def flag_type_matrix(spark, root):
    """Status under every verdict source side by side per number (one pivoting aggregation)."""
    flags = _t(spark, root, "company_flags")
    wide = flags.groupBy("phone_number").pivot("type", list(MATRIX_TYPES)).agg(F.max("status"))
    present = sum((F.col(t).isNotNull().cast("int") for t in MATRIX_TYPES), F.lit(0))
    positive = sum((F.coalesce((F.col(t) == 1).cast("int"), F.lit(0)) for t in MATRIX_TYPES), F.lit(0))
    return wide.select("phone_number", *[F.col(t).cast("int").alias(t) for t in MATRIX_TYPES],
                       present.cast("int").alias("n_types"), positive.cast("int").alias("n_positive"))


def verdict_changes(spark, root):
    """Stored contacts verdicts against fresh ones, number by number."""
    old = (_t(spark, root, "company_flags").where(F.col("type") == S.CONTACTS_TYPE)
           .select(F.col("phone_number").alias("number"), F.col("status").alias("old_status")))
    new = _verdicts(spark, root).select("number", F.col("status").alias("new_status"))
    joined = old.join(new, "number", "full")
    change = (F.when(F.col("old_status").isNull(), F.lit("new"))
              .when(F.col("new_status").isNull(), F.lit("no_verdict"))
              .when(F.col("old_status") == F.col("new_status"), F.lit("same"))
              .when(F.col("new_status") == 1, F.lit("to_1"))
              .otherwise(F.lit("to_0")))
    return joined.select("number", "old_status", "new_status", change.alias("change"))


def stale_company_flags(spark, root):
    """Contacts verdicts older than the newest contact saved for their number."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    flags = _t(spark, root, "company_flags").where(F.col("type") == S.CONTACTS_TYPE)
    newest = _t(spark, root, "contact_entries").groupBy("number").agg(F.max("created_at").alias("newest_at"))
    joined = flags.join(newest, flags.phone_number == newest.number)
    newest_utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), F.col("newest_at").cast("timestamp_ntz"))
    return joined.where(F.col("updated_at") < newest_utc).select("phone_number", "status", "updated_at", "newest_at")


# ---------------------------------------------------------------- sketches

def approx_distinct_owners(spark, root, lg_k: int = 14):
    """Estimated distinct owners per number with an HLL sketch per number.

    The sketch stays a short exact list for the many numbers with few owners and becomes a
    2^lg_k-register HLL (about 0.8% standard error at lg_k = 14) only for busy numbers;
    partial sketches merge map-side, so a hot number never ships its rows.
    """
    contacts = _t(spark, root, "contact_entries").where(~C.is_anonymous())
    sketch = F.hll_sketch_agg("profile_id", lg_k)
    return contacts.groupBy("number").agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_owners"))


def approx_top_name_tokens(spark, root, min_share: float = 0.0075):
    """Tokens holding a large share of current name weight."""
    texts = normalize_names(spark, root)
    weights = (texts.select(F.explode(split_spaces(F.col("text"))).alias("token"), "count")
               .groupBy("token").agg(F.sum("count").alias("w")))
    weights = saved(weights, "token-weights")
    total = weights.agg(F.sum("w")).first()[0] or 0
    if total == 0:
        return weights.select("token", F.lit(0.0).alias("est_share")).limit(0)
    return weights.select("token", (F.col("w") / F.lit(total)).alias("est_share")).where(F.col("est_share") >= min_share)


def approx_variant_quantiles(spark, root):
    """Approximate quantiles of variants per number."""
    counts = C.variant_counts(_variants(spark, root))
    q = F.percentile_approx("n_variants", [0.5, 0.9, 0.99], 10000)
    return counts.agg(F.count(F.lit(1)).alias("n_numbers"), q.alias("_q"), F.max("n_variants").alias("max_variants")) \
        .select("n_numbers", F.col("_q")[0].cast("double").alias("q50"), F.col("_q")[1].cast("double").alias("q90"),
                F.col("_q")[2].cast("double").alias("q99"), "max_variants")


# ---------------------------------------------------------------- routes and languages

def route_models(spark, root):
    """Tagger model of each text's declared language."""
    samples = _t(spark, root, "lang_samples").select("sample_id", "lang")
    return TG.route_models(samples, _t(spark, root, "model_routes"))


def language_route_mix(spark, root):
    """How declared languages spread over the tagger routes."""
    routed = route_models(spark, root)
    return routed.groupBy("model").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.count_if(F.col("lang").isNull()).alias("n_null"),
                                       F.countDistinct("lang").alias("n_langs"))


def tag_by_declared_route(spark, root):
    """Tokens and tags of each text with the lexicon of its declared language's route."""
    samples = _t(spark, root, "lang_samples")
    routed = TG.route_models(samples.select("sample_id", "lang", normalize_text(F.col("text")).alias("text")),
                             _t(spark, root, "model_routes"))
    tagged = TG.tag_texts(routed, _t(spark, root, "tag_lexicon"), None, "model")
    return routed.join(tagged, ["model", "text"]).select("sample_id", "model", "tokens", "tags")


def routed_inference(spark, root):
    """Routed inference through per-worker model loaders; the stand-in models serve the lexicon."""
    samples = _t(spark, root, "lang_samples")
    routed = TG.route_models(samples.select(F.col("sample_id").alias("id"), "lang",
                                            normalize_text(F.col("text")).alias("text")),
                             _t(spark, root, "model_routes"))
    lexicon = TG.save_lexicon(_t(spark, root, "tag_lexicon"))
    return TG.routed_inference(routed, TG.lexicon_loader(lexicon), key=lexicon)


def _profiles(spark, root):
    samples = _t(spark, root, "lang_samples")
    return L.fit_profiles(samples.where(~L.is_held_out(F.col("sample_id"))))


def fit_language_profiles(spark, root):
    """Character n-gram profiles of the training samples, saved as a table."""
    out = new_run_dir(spark, "language-profiles")
    _profiles(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _detector(spark, root):
    return L.prepare_detector(fit_language_profiles(spark, root))


def detect_language(spark, root):
    """Detected language of every sample."""
    samples = _t(spark, root, "lang_samples")
    return L.detect_language(samples, _detector(spark, root)).select("sample_id", "detected")


def detection_accuracy(spark, root):
    """Detection accuracy per declared language on held-out samples."""
    samples = _t(spark, root, "lang_samples")
    detector = _detector(spark, root)
    fitted = detector.profiles.select("lang").distinct()
    held = samples.where(L.is_held_out(F.col("sample_id")) & F.col("text").isNotNull()) \
        .withColumn("lang", L.clean_lang(F.col("lang"))) \
        .where(F.size(F.regexp_extract_all(F.col("text"), F.lit(r"[^\p{Z}\x{9}-\x{D}\x{1C}-\x{1F}\x{85}]+"), 0)) >= 3)
    held = held.join(F.broadcast(fitted), "lang", "left_semi")
    found = L.detect_language(held, detector)
    return (found.groupBy("lang").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_if(F.col("detected") == F.col("lang")).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n")))


def classify_all_numbers_routed(spark, root):
    """Flagship with language detection and routing."""
    return P.classify_numbers_routed(_t(spark, root, "contact_entries"), _t(spark, root, "tag_lexicon"),
                                     _t(spark, root, "model_routes"), _detector(spark, root))


# ---------------------------------------------------------------- corpora

def _sentences(spark, root):
    sentences, _ = CO.read_conll(_t(spark, root, "conll_lines"))
    return sentences


def read_conll(spark, root):
    """Sentences of the raw corpus files; malformed lines are quarantined."""
    sentences, malformed = CO.read_conll(_t(spark, root, "conll_lines"))
    malformed.write.mode("overwrite").parquet(new_run_dir(spark, "conll-malformed"))
    return sentences


def to_iobes(spark, root):
    """IOBES tags of every sentence."""
    return CO.iobes_sentences(_sentences(spark, root)).select("file_name", "sentence_no", "tags")


def invalid_tag_sequences(spark, root):
    """I- tags that open an entity."""
    return CO.invalid_sequences(_sentences(spark, root))


def corpus_tag_stats(spark, root):
    """Tag frequencies per corpus and split."""
    return CO.tag_stats(_sentences(spark, root))


def training_batches(spark, root):
    """Seeded fixed-size training batches per corpus."""
    return CO.training_batches(_sentences(spark, root), seed=42)


def _saved_vocab(spark, sentences):
    out = new_run_dir(spark, "tag-vocab")
    CO.fit_tag_vocab(sentences).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fit_tag_vocab(spark, root):
    """Tag dictionaries of the training splits, saved as a table."""
    return _saved_vocab(spark, _sentences(spark, root))


def encode_tags(spark, root):
    """Tag ids of every sentence."""
    sentences = _sentences(spark, root)
    return CO.encode_tags(sentences, _saved_vocab(spark, sentences)).select("file_name", "sentence_no", "tag_ids")


def decode_tags(spark, root):
    """Tags decoded back from the tag ids of every sentence."""
    sentences = _sentences(spark, root)
    vocab = _saved_vocab(spark, sentences)
    encoded = CO.encode_tags(sentences, vocab).select("corpus", "file_name", "sentence_no", "tag_ids")
    return CO.decode_tags(encoded, vocab).select("file_name", "sentence_no", "tags")


def prepare_training_corpus(spark, root):
    """Whole corpus job: sentences in the declared scheme, dictionaries, tag ids and batches."""
    sentences, malformed = CO.read_conll(_t(spark, root, "conll_lines"))
    out = new_run_dir(spark, "prepared-corpus")
    malformed.write.mode("overwrite").parquet(f"{out}/malformed")
    final = CO.declared_scheme(sentences)
    final.write.mode("overwrite").parquet(f"{out}/sentences")
    final = spark.read.parquet(f"{out}/sentences")
    CO.fit_tag_vocab(final).write.mode("overwrite").parquet(f"{out}/tag_vocab")
    vocab = spark.read.parquet(f"{out}/tag_vocab")
    batches = CO.training_batches(final, seed=42)
    prepared = CO.encode_tags(final, vocab).join(batches.drop("corpus"), CO.SENTENCE_KEY, "left")
    prepared.select("corpus", "split", "file_name", "sentence_no", "tokens", "tags", "tag_ids", "batch_no") \
        .write.mode("overwrite").parquet(f"{out}/prepared")
    return spark.read.parquet(f"{out}/prepared")


def _gold_pairs(spark, root):
    gold = _sentences(spark, root).where(F.col("split").isin("valid", "test"))
    return M.aligned(gold, _t(spark, root, "tagger_outputs"))


def entity_f1(spark, root):
    """Exact-span scores of the saved predictions per model, split and type."""
    return M.entity_f1(_gold_pairs(spark, root))


def token_f1(spark, root):
    """Per-token scores of the saved predictions per model, split and type."""
    return M.token_f1(_gold_pairs(spark, root))


def tagger_output_alignment(spark, root):
    """What is wrong, if anything, with each saved prediction."""
    return M.alignment_status(_t(spark, root, "tagger_outputs"), _sentences(spark, root))


def evaluate_tagger_outputs(spark, root):
    """Span and token scores together; predictions failing alignment are reported to a table.

    The parsed gold corpus feeds both the alignment report and the scores, so it is written
    once under the work folder and read back, which also cuts the lineage to the raw lines.
    """
    out = new_run_dir(spark, "evaluation")
    _sentences(spark, root).write.mode("overwrite").parquet(f"{out}/sentences")
    sentences = spark.read.parquet(f"{out}/sentences")
    outputs = _t(spark, root, "tagger_outputs")
    M.alignment_status(outputs, sentences).where(F.col("status") != "ok") \
        .write.mode("overwrite").parquet(f"{out}/misaligned")
    pairs = M.aligned(sentences.where(F.col("split").isin("valid", "test")), outputs)
    return (M.entity_f1(pairs).withColumn("level", F.lit("span"))
            .unionByName(M.token_f1(pairs).withColumn("level", F.lit("token")))
            .select("level", *M.SCORE_COLUMNS))


def train_name_tagger(spark, root):
    """Tags of the valid and test sentences by taggers trained on the corpora; taggers and scores are saved."""
    sentences = saved(_sentences(spark, root), "sentences")
    taggers = NT.train_taggers(sentences)
    NT.save_taggers(sentences, taggers)
    found = saved(NT.tag_sentences(sentences.where(F.col("split") != "train"), taggers), "tagged-sentences")
    pairs = found.withColumnRenamed("corpus", "model")
    scores = M.entity_f1(pairs).withColumn("level", F.lit("span")).unionByName(M.token_f1(pairs).withColumn("level", F.lit("token")))
    scores.write.parquet(new_run_dir(spark, "tagger-scores"))
    return found.select("corpus", "split", *CO.SENTENCE_KEY, F.col("pred").alias("tags"))


def _saved_fitted_lexicon(spark, root):
    out = new_run_dir(spark, "fitted-lexicon")
    CO.fit_lexicon(_sentences(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def fit_lexicon_from_corpus(spark, root):
    """A token-to-tag lexicon per model learned from the training corpora, saved as a table."""
    return _saved_fitted_lexicon(spark, root)


def classify_numbers_with_fitted_lexicon(spark, root):
    """Flagship verdicts with the lexicon learned from the corpora."""
    lexicon = _saved_fitted_lexicon(spark, root).select("model", "token", "tag")
    return P.classify_numbers(_t(spark, root, "contact_entries"), lexicon, DEFAULT_MODEL)


def score_lexicon_tagger(spark, root):
    """The shipped lexicon used as a tagger on the valid and test corpora, scored like a model.

    Each gold token is normalised like a name and looked up in every model's lexicon; the
    model is scored on the corpus it is trained on. Lexicon tags in IOBES (S-, E-) are read
    as BIO (B-, I-) so spans compare with the BIO gold.
    """
    gold = _sentences(spark, root).where(F.col("split").isin("valid", "test"))
    return M.entity_f1(lexicon_predictions(gold, _t(spark, root, "tag_lexicon")))


def lexicon_predictions(gold: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(model, split, file_name, sentence_no, tags, pred) with lexicon predictions per token."""
    per_model = gold.select("split", "file_name", "sentence_no", "tags",
                            F.explode(CO.corpus_models(F.col("corpus"))).alias("model"), "tokens")
    toks = per_model.select("model", "file_name", "sentence_no",
                            F.posexplode("tokens").alias("pos", "raw"))
    toks = toks.withColumn("token", F.array_join(normalized_tokens(F.col("raw")), " "))
    lex = TG.maybe_broadcast(TG.model_lexicon(lexicon, None))
    bio = F.regexp_replace(F.regexp_replace(F.col("tag"), "^S-", "B-"), "^E-", "I-")
    tagged = toks.join(lex, ["model", "token"], "left").select(
        "model", "file_name", "sentence_no", "pos", F.coalesce(bio, F.lit("O")).alias("p"))
    preds = tagged.groupBy("model", "file_name", "sentence_no").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "p"))), lambda s: s["p"]).alias("pred"))
    return per_model.join(preds, ["model", "file_name", "sentence_no"]).select(
        "model", "split", "file_name", "sentence_no", "tags", "pred")


# ---------------------------------------------------------------- batches and streams

def _store(spark, root, name):
    return S.BatchStore(spark, new_run_dir(spark, name), _t(spark, root, "conversion_log"),
                        _t(spark, root, "company_flags")).prepare()


def _all_shards(spark, root):
    return SH.read_shards(spark, _shard_store(spark, root))


def classify_request_batch(spark, root):
    """All requests as one batch: decode, gate, classify, log and merge; returns the verdict table."""
    store = _store(spark, root, "request-batch")
    B.run_batch(store, 0, _t(spark, root, "number_requests"), _all_shards(spark, root),
                _t(spark, root, "tag_lexicon"), NOW, DEFAULT_MODEL)
    return store.verdicts()


def classify_requests_by_language(spark, root):
    """All requests as one batch whose names are tagged by the loaded model of their detected language."""
    store = _store(spark, root, "request-batch-by-language")
    lexicon = TG.save_lexicon(_t(spark, root, "tag_lexicon"))
    tagging = P.model_tagging(TG.lexicon_loader(lexicon), lexicon, routes=_t(spark, root, "model_routes"),
                              detector=_detector(spark, root))
    B.run_batch(store, 0, _t(spark, root, "number_requests"), _all_shards(spark, root), None, NOW, tagging=tagging)
    return store.verdicts()


def reclassify_drifted_numbers(spark, root):
    """The verdict table after numbers whose names changed a lot since their last run were classified again."""
    store = _store(spark, root, "drifted-numbers")
    B.reclassify_drifted(store, 0, _t(spark, root, "contact_entries"), _t(spark, root, "tag_lexicon"), NOW)
    return store.verdicts()


def commit_batch_outputs(spark, root):
    """All requests as one committed batch; per batch of the store, its log rows, verdicts and whether readers see them."""
    store = _store(spark, root, "batch-commits")
    B.run_batch(store, 0, _t(spark, root, "number_requests"), _all_shards(spark, root),
                _t(spark, root, "tag_lexicon"), NOW, DEFAULT_MODEL)
    return store.batches()


def ingest_request_stream(spark, root, files_per_trigger=None):
    """Stream the request table; return the accepted side (rejected rows go to quarantine)."""
    out = new_run_dir(spark, "request-ingest")
    stream = ST.request_stream(spark, table_path(root, "number_requests"), files_per_trigger=files_per_trigger)
    ST.ingest_requests(stream, out).awaitTermination()
    return spark.read.schema("request_id long, received_at timestamp, number long, shard string") \
        .parquet(f"{out}/accepted").select("request_id", "received_at", "number", "shard")


def requests_hourly_stream(spark, root, files_per_trigger=None):
    """Stream the request table; accepted and rejected counts per hour of arrival."""
    out = new_run_dir(spark, "request-hourly")
    stream = ST.request_stream(spark, table_path(root, "number_requests"), files_per_trigger=files_per_trigger)
    ST.monitor_hourly(stream, out).awaitTermination()
    return ST.read_hourly(spark, out)


def classify_request_stream(spark, root, files_per_trigger=None):
    """Stream the request table through the classifier; returns the verdict table at the end."""
    store = _store(spark, root, "request-stream")
    stream = ST.request_stream(spark, table_path(root, "number_requests"), files_per_trigger=files_per_trigger)
    ST.classify_requests(stream, store, _all_shards(spark, root), _t(spark, root, "tag_lexicon"),
                         f"{store.path}/_checkpoint").awaitTermination()
    return store.verdicts()


# ---------------------------------------------------------------- tagger robustness

def tagger_agreement(spark, root):
    """How much the company call depends on the tagger: routed and fitted-lexicon verdicts
    against the shipped-lexicon flagship, over the numbers all of them classify.

    One row per alternative tagger: numbers compared, numbers with the same label, with the
    same status, and the share of equal statuses.
    """
    texts = saved(P.variant_texts(_variants(spark, root)), "variant-texts")
    lexicon, keys = _t(spark, root, "tag_lexicon"), ["number", "name_hash"]
    fitted = _saved_fitted_lexicon(spark, root).select("model", "token", "tag")
    base = P.verdicts(TG.vote_rows(texts, keys, lexicon)).select("number", F.col("label").alias("l0"), F.col("status").alias("s0"))
    routed = P.verdicts(P.label_routed(texts, lexicon, _t(spark, root, "model_routes"), _detector(spark, root)))
    others = (routed.select("number", F.lit("routed").alias("tagger"), "label", "status")
              .unionByName(P.verdicts(TG.vote_rows(texts, keys, fitted))
                           .select("number", F.lit("fitted_lexicon").alias("tagger"), "label", "status")))
    joined = others.join(base, "number")
    return (joined.groupBy("tagger")
            .agg(F.count(F.lit(1)).alias("n_numbers"),
                 F.count_if(F.col("label") == F.col("l0")).alias("n_same_label"),
                 F.count_if(F.col("status") == F.col("s0")).alias("n_same_status"))
            .withColumn("agreement", F.col("n_same_status") / F.col("n_numbers")))


def compare_taggers(spark, root):
    """Each number's company status under each of four models, to see where the choice matters."""
    lexicon = TG.save_lexicon(_t(spark, root, "tag_lexicon"))
    return RP.compare_taggers(_t(spark, root, "contact_entries"), COMPARED_MODELS, TG.lexicon_loader(lexicon), lexicon)


# ---------------------------------------------------------------- audits

def company_directory(spark, root):
    """The organisation name behind each company number."""
    labelled = P.attach_labels(_variants(spark, root), _t(spark, root, "tag_lexicon"), DEFAULT_MODEL)
    return RP.company_directory(labelled)


def link_company_numbers(spark, root):
    """The company that each company number belongs to, over all the names it is saved under."""
    return CP.link_companies(P.attach_labels(_variants(spark, root), _t(spark, root, "tag_lexicon"), DEFAULT_MODEL))


def company_status_timeline(spark, root):
    """The months in which each number became a company or stopped being one."""
    return TL.status_timeline(_t(spark, root, "contact_entries"), _t(spark, root, "tag_lexicon"), DEFAULT_MODEL)


def source_agreement(spark, root):
    """Agreement of names with each other verdict source, by the weight that makes a company."""
    return RP.source_agreement(_verdicts(spark, root), _t(spark, root, "company_flags"), MATRIX_TYPES[1:])


def verdict_history(spark, root):
    """Each number's committed verdicts in commit order, and how often a company stopped being one."""
    committed = _t(spark, root, "batch_verdicts").distinct().join(_t(spark, root, "batch_commits"), "batch_id")
    in_order = F.sort_array(F.collect_list(F.struct("committed_at", "batch_id", "status")))
    rows = committed.groupBy("phone_number").agg(in_order.alias("v"))
    pairs = F.zip_with(F.slice("v", F.lit(1), F.size("v") - 1), F.slice("v", F.lit(2), F.size("v") - 1),
                       lambda a, b: F.when((a["status"] == 1) & (b["status"] == 0), b["committed_at"]))
    rows = rows.withColumn("drops", F.filter(pairs, lambda at: at.isNotNull()))
    return rows.select("phone_number", F.col("v.batch_id").alias("batch_ids"), F.col("v.status").alias("statuses"),
                       F.size("drops").cast("long").alias("n_drops"), F.array_max("drops").alias("last_drop_at"))


def shard_request_skew(spark, root):
    """Accepted requests per shard and hour, with the number that dominates each."""
    accepted = R.accepted_requests(_decoded(spark, root)).withColumn("hour", F.date_trunc("hour", "received_at"))
    numbers = accepted.groupBy("shard", "hour", "number").agg(F.count(F.lit(1)).alias("n"))
    top = F.max(F.struct(F.col("n"), (-F.col("number")).alias("least"))).alias("top")
    shards = numbers.groupBy("shard", "hour").agg(F.sum("n").alias("n_requests"), F.count(F.lit(1)).alias("n_numbers"), top)
    hours = shards.groupBy("hour").agg(F.sum("n_requests").alias("of_hour"))
    return shards.join(hours, "hour").select(
        "shard", "hour", "n_requests", "n_numbers", (-F.col("top.least")).alias("top_number"),
        F.col("top.n").alias("top_requests"), (F.col("n_requests") / F.col("of_hour")).alias("hour_share"))


def lexicon_conflicts(spark, root):
    """Tokens that the models' lexicons tag differently, with their weight in current names."""
    lexicon = _t(spark, root, "tag_lexicon").select("token", "model", "tag").withColumn("label", vote_tags(F.array("tag")))
    differ = lexicon.groupBy("token").agg(F.count_distinct("tag").alias("tags"), (F.count_distinct("label") > 1).alias("labels_differ"))
    words = distinct_name_texts(spark, root).select("n_rows", F.explode(F.split("text", " ")).alias("token"))
    weights = words.groupBy("token").agg(F.sum("n_rows").alias("n_rows"))
    return (lexicon.join(differ.where("tags > 1"), "token").join(weights, "token", "left")
            .select("token", "model", "tag", "label", "labels_differ", F.coalesce("n_rows", F.lit(0)).alias("n_rows")))
