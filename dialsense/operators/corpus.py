"""Labelled corpora: token-per-line files to sentences, tag schemes, dictionaries, batches.

Sentence numbering needs the order of lines inside a file. Instead of one window per file,
which would sort a large file in a single task, lines are cut into fixed-size chunks of
line numbers: each chunk is ordered on its own, and small per-chunk summaries carry the
state across chunk edges (whether the previous line ended a sentence, and how many
sentences started before the chunk).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialsense.functions.tags import broken_starts, to_iobes
from dialsense.functions.text import WHITESPACE, normalized_tokens

CHUNK_LINES = 1 << 16
DOCSTART = "-DOCSTART-"
# Training batch sizes per corpus.
BATCH_SIZES = {"ontonotes": 60, "collection3": 10}
# Corpora whose configuration declares the IOBES scheme.
IOBES_CORPORA = ("collection3",)
# Which taggers each training corpus trains.
CORPUS_MODELS = {"ontonotes": ("ner_ontonotes_bert", "ner_ontonotes_bert_mult"),
                 "collection3": ("ner_collection3_bert", "ner_rus_bert")}
SENTENCE_KEY = ["file_name", "sentence_no"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Per line: cleaned fields, whether it ends a sentence, whether it is malformed."""
    clean = F.regexp_replace(F.col("line"), F.lit(f"[{WHITESPACE}]+$"), "")
    fields = F.regexp_extract_all(clean, F.lit(r"[^ \t]+"), 0)
    out = lines.select("corpus", "split", "file_name", "line_no", fields.alias("_f"))
    boundary = (F.size("_f") == 0) | (F.get(F.col("_f"), 0) == DOCSTART)
    return out.select("corpus", "split", "file_name", "line_no", boundary.alias("boundary"),
                      (~boundary & (F.size("_f") == 1)).alias("malformed"),
                      F.get(F.col("_f"), 0).alias("token"), F.try_element_at(F.col("_f"), F.lit(-1)).alias("tag"))


def _chunk_summaries(lines: DataFrame) -> DataFrame:
    """Per chunk of a file: whether the line before it ended a sentence, and how many sentences started before it."""
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "boundary")))
    chunks = lines.groupBy("file_name", "_chunk").agg(F.transform(in_order, lambda x: x["boundary"]).alias("b"))
    after_boundary = F.zip_with("b", F.slice("b", F.lit(2), F.size("b")), lambda before, b: before & ~b)
    chunks = chunks.select("file_name", "_chunk", F.get("b", F.lit(0)).alias("first"), F.element_at("b", -1).alias("last"),
                           F.size(F.filter(after_boundary, lambda s: s)).alias("inner"))
    by_chunk = Window.partitionBy("file_name").orderBy("_chunk")
    chunks = chunks.withColumn("_before", F.coalesce(F.lag("last").over(by_chunk), F.lit(True)))
    starts = F.col("inner") + (F.col("_before") & ~F.col("first")).cast("int")
    earlier = F.sum(starts).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
    return chunks.select("file_name", "_chunk", "_before", F.coalesce(earlier, F.lit(0)).alias("_offset"))


def number_sentences(parsed: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add ``sentence_no``: the count of sentence starts up to each line within its file.

    A sentence starts at a non-boundary line whose previous line is a boundary or absent.
    """
    lines = parsed.withColumn("_chunk", F.floor((F.col("line_no") - 1) / chunk_lines))
    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    lines = lines.join(_chunk_summaries(lines), ["file_name", "_chunk"])
    starts = ~F.col("boundary") & F.coalesce(F.lag("boundary").over(in_chunk), F.col("_before"))
    lines = lines.withColumn("_start", starts.cast("int"))
    running = F.sum("_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0))
    return lines.withColumn("sentence_no", (F.col("_offset") + running).cast("int")).drop("_chunk", "_before", "_start", "_offset")


def read_conll(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sentences, malformed lines) from raw corpus lines.

    Sentences are ``(corpus, split, file_name, sentence_no, tokens, tags)``; a malformed line
    (a token with no tag) is dropped without ending its sentence and reported with its
    file and line number.
    """
    numbered = number_sentences(parse_lines(lines))
    good = numbered.where(~F.col("boundary") & ~F.col("malformed"))
    item = F.struct("line_no", "token", "tag")
    sentences = (good.groupBy("corpus", "split", "file_name", "sentence_no")
                 .agg(F.array_sort(F.collect_list(item)).alias("_s"))
                 .select("corpus", "split", "file_name", "sentence_no",
                         F.transform("_s", lambda s: s["token"]).alias("tokens"),
                         F.transform("_s", lambda s: s["tag"]).alias("tags")))
    malformed = numbered.where("malformed").select("corpus", "split", "file_name", "line_no", "token")
    return sentences, malformed


def iobes_sentences(sentences: DataFrame) -> DataFrame:
    return sentences.withColumn("tags", to_iobes(F.col("tags")))


def declared_scheme(sentences: DataFrame) -> DataFrame:
    """Tags in each corpus's declared scheme: IOBES where declared, BIO otherwise."""
    return sentences.withColumn(
        "tags", F.when(F.col("corpus").isin(*IOBES_CORPORA), to_iobes(F.col("tags"))).otherwise(F.col("tags")))


def invalid_sequences(sentences: DataFrame) -> DataFrame:
    """Every I-X tag that opens an entity, with its sentence and position."""
    found = sentences.select("file_name", "sentence_no", "tags", F.explode(broken_starts(F.col("tags"))).alias("pos"))
    return found.select("file_name", "sentence_no", F.col("pos").cast("int").alias("pos"),
                        F.get(F.col("tags"), F.col("pos")).alias("tag"))


def tag_stats(sentences: DataFrame) -> DataFrame:
    """Tag occurrences and sentences containing each tag, per corpus and split.

    The first occurrence of a tag in its sentence counts the sentence, so one aggregation
    gives both numbers without a distinct count.
    """
    toks = sentences.select("corpus", "split", "tags", F.posexplode("tags").alias("pos", "tag"))
    first = F.array_position(F.col("tags"), F.col("tag")) == F.col("pos") + 1
    return toks.groupBy("corpus", "split", "tag").agg(F.count(F.lit(1)).alias("n_tokens"),
                                                      F.count_if(first).alias("n_sentences"))


def _batch_size(corpus: Column, sizes: dict[str, int]) -> Column:
    expr = None
    for name, size in sizes.items():
        expr = F.when(corpus == name, F.lit(size)) if expr is None else expr.when(corpus == name, F.lit(size))
    return expr


def training_batches(sentences: DataFrame, seed: int = 42, sizes: dict[str, int] | None = None,
                     buckets_hex: int = 3) -> DataFrame:
    """Shuffle each corpus's training sentences into fixed-size batches, repeatably per seed.

    A sentence's place is the order of md5(seed, file, sentence). Ranks are computed per
    hash bucket (the first hex digits of the hash, which order like the hash itself) plus
    the bucket's offset from a small summary table, so no task sorts a whole corpus.
    """
    sizes = sizes or BATCH_SIZES
    train = sentences.where(F.col("split") == "train").select("corpus", *SENTENCE_KEY)
    key = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), F.col("file_name"), F.col("sentence_no").cast("string")))
    keyed = train.withColumn("_h", key).withColumn("_b", F.substring("_h", 1, buckets_hex))
    sizes_df = keyed.groupBy("corpus", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("corpus").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes_df.select("corpus", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("corpus", "_b").orderBy("_h", "file_name", "sentence_no")
    ranked = keyed.withColumn("_rn", F.row_number().over(local)).join(offsets, ["corpus", "_b"])
    rank0 = F.col("_off") + F.col("_rn") - 1
    return ranked.select("corpus", *SENTENCE_KEY,
                         F.floor(rank0 / _batch_size(F.col("corpus"), sizes)).cast("int").alias("batch_no"))


def fit_tag_vocab(sentences: DataFrame) -> DataFrame:
    """Per corpus: tags of the training split numbered by frequency, 'O' always present."""
    train = sentences.where(F.col("split") == "train")
    freq = train.select("corpus", F.explode("tags").alias("tag")).groupBy("corpus", "tag") \
        .agg(F.count(F.lit(1)).alias("freq"))
    corpora = sentences.select("corpus").distinct()
    with_o = corpora.select("corpus", F.lit("O").alias("tag"), F.lit(0).cast("long").alias("freq")) \
        .join(freq.where(F.col("tag") == "O").select("corpus"), "corpus", "left_anti")
    vocab = freq.unionByName(with_o)
    order = Window.partitionBy("corpus").orderBy(F.desc("freq"), F.asc("tag"))
    return vocab.select("corpus", "tag", (F.row_number().over(order) - 1).cast("int").alias("tag_id"), "freq")


def _vocab_maps(vocab: DataFrame) -> DataFrame:
    """One row per corpus with tag -> id and id -> tag maps (a tag set, so small)."""
    return F.broadcast(vocab.groupBy("corpus").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "tag_id"))).alias("_to_id"),
        F.map_from_entries(F.collect_list(F.struct("tag_id", "tag"))).alias("_to_tag")))


def encode_tags(sentences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add ``tag_ids``: each tag's id, unknown tags mapped to the id of 'O'; no padding."""
    joined = sentences.join(_vocab_maps(vocab), "corpus", "left")
    o_id = F.try_element_at(F.col("_to_id"), F.lit("O"))
    ids = F.transform("tags", lambda t: F.coalesce(F.try_element_at(F.col("_to_id"), t), o_id))
    return joined.withColumn("tag_ids", ids).drop("_to_id", "_to_tag")


def decode_tags(encoded: DataFrame, vocab: DataFrame) -> DataFrame:
    """Replace ``tag_ids`` by ``tags``; an id missing from the dictionary gives 'O'."""
    joined = encoded.join(_vocab_maps(vocab), "corpus", "left")
    tags = F.transform("tag_ids", lambda i: F.coalesce(F.try_element_at(F.col("_to_tag"), i), F.lit("O")))
    return joined.withColumn("tags", tags).drop("_to_id", "_to_tag")


def corpus_models(corpus: Column) -> Column:
    """The models a training corpus trains, as an array."""
    expr = None
    for name, models in CORPUS_MODELS.items():
        arr = F.array(*[F.lit(m) for m in models])
        expr = F.when(corpus == name, arr) if expr is None else expr.when(corpus == name, arr)
    return expr


def fit_lexicon(sentences: DataFrame) -> DataFrame:
    """(model, token, tag, freq, n): each normalised training token's most frequent tag.

    Tokens are normalised like names (lower-case, strip, split, title-case); tokens that
    normalise to nothing or to several tokens are skipped. Ties go to the smallest tag.
    """
    train = sentences.where(F.col("split") == "train")
    pairs = train.select("corpus", F.explode(F.arrays_zip("tokens", "tags")).alias("p"))
    normed = pairs.select("corpus", normalized_tokens(F.col("p.tokens")).alias("_t"), F.col("p.tags").alias("tag"))
    normed = normed.where(F.size("_t") == 1).select("corpus", F.col("_t")[0].alias("token"), "tag")
    counts = normed.groupBy("corpus", "token", "tag").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("corpus", "token").agg(
        F.sum("c").alias("n"), F.min(F.struct((-F.col("c")).alias("neg"), F.col("tag"))).alias("_b"))
    return best.select(F.explode(corpus_models(F.col("corpus"))).alias("model"), "token",
                       F.col("_b.tag").alias("tag"), (-F.col("_b.neg")).alias("freq"), "n")
