"""Token tagging with a lexicon, model routing and routed inference with real models.

The stand-in tagger looks each token up in a ``(model, token, tag)`` table; unknown tokens
get ``O``. The lexicon is broadcast only after its row count has been checked; a larger
one is joined with a shuffle instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialsense.functions.tags import is_org_tag, is_person_tag, vote_label
from dialsense.functions.text import split_spaces
from dialsense.session import new_run_dir

DEFAULT_MODEL = "ner_ontonotes_bert_mult"
MODELS = ("ner_ontonotes_bert_mult", "ner_ontonotes_bert", "ner_collection3_bert", "ner_rus_bert")
MAX_MODEL_TOKENS = 512
BROADCAST_ROWS = 2_000_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than max_rows + 1 rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a side whose row count is checked to be small, else the side as is."""
    return F.broadcast(df) if fits(df, max_rows) else df


def model_lexicon(lexicon: DataFrame, model: str | None) -> DataFrame:
    """(token, tag) of one model, or (model, token, tag) of all; one row per key."""
    if model is None:
        return lexicon.select("model", "token", "tag").dropDuplicates(["model", "token"])
    return lexicon.where(F.col("model") == model).select("token", "tag").dropDuplicates(["token"])


def _explode_tokens(rows: DataFrame, keys: list[str], text_col: str, model_col: str | None,
                    carry: list[str] | None = None) -> DataFrame:
    carried = list(dict.fromkeys(keys + ([model_col] if model_col else []) + (carry or [])))
    return rows.select(*carried, F.posexplode_outer(split_spaces(F.col(text_col))).alias("_pos", "token"))


def _lookup(tokens: DataFrame, lexicon: DataFrame, model: str | None, model_col: str | None) -> DataFrame:
    lex = maybe_broadcast(model_lexicon(lexicon, model))
    if model is None:
        lex = lex.withColumnRenamed("model", model_col)
        return tokens.join(lex, [model_col, "token"], "left")
    return tokens.join(lex, "token", "left")


def _digest(text_col: str) -> Column:
    """Stands for a text in its token rows, as copies of a long text would grow with the square of its length."""
    return F.unhex(F.sha2(F.col(text_col), 256))


def tag_texts(texts: DataFrame, lexicon: DataFrame, model: str | None = DEFAULT_MODEL,
              model_col: str = "model") -> DataFrame:
    """Distinct normalised texts (per model when ``model`` is None) with tokens and tags.

    With ``model`` set, every text uses that model's lexicon; with ``model=None`` the row's
    ``model_col`` picks it. Of a text's token rows only the first one carries the text.
    """
    routed = [] if model is not None else [model_col]
    distinct = texts.select(*routed, "text").distinct().withColumn("_key", _digest("text"))
    tokens = _explode_tokens(distinct, ["_key"], "text", model_col if model is None else None, ["text"])
    tokens = tokens.withColumn("text", F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0, F.col("text")))
    item = F.when(F.col("_pos").isNotNull(), F.struct(F.col("_pos"), F.coalesce(F.col("tag"), F.lit("O")).alias("tag")))
    tagged = _lookup(tokens, lexicon, model, model_col).groupBy(*routed, "_key").agg(
        F.max("text").alias("text"), F.array_sort(F.collect_list(item)).alias("_seq"))
    no_tokens = F.array().cast("array<string>")
    return tagged.select(*routed, "text", F.coalesce(split_spaces(F.col("text")), no_tokens).alias("tokens"),
                         F.transform("_seq", lambda s: s["tag"]).alias("tags"))


def _votes() -> list[Column]:
    """Tag votes of a group of looked-up tokens, counted without building tag arrays."""
    tag = F.coalesce(F.col("tag"), F.lit("O"))
    has_token = F.col("_pos").isNotNull()
    return [F.count_if(has_token & is_person_tag(tag)).alias("_p"), F.count_if(has_token & is_org_tag(tag)).alias("_o"),
            F.count_if(has_token).alias("_n")]


def _voted() -> Column:
    return vote_label(F.col("_p"), F.col("_o"), F.col("_n") - F.col("_p") - F.col("_o")).alias("label")


def vote_rows(rows: DataFrame, keys: list[str], lexicon: DataFrame, model: str | None = DEFAULT_MODEL,
              text_col: str = "text", model_col: str | None = None) -> DataFrame:
    """Add the person / org / other ``label`` of each row's normalised text.

    Rows must be unique on ``keys``; the result keeps their columns except the text, which
    is not copied into every token row unless it is one of the keys. When the input is already
    partitioned on the keys (for instance by a ``groupBy``), this adds no shuffle.
    """
    others = [c for c in rows.columns if c not in keys and c != text_col]
    tokens = _explode_tokens(rows, keys, text_col, model_col if model is None else None, others)
    counts = _lookup(tokens, lexicon, model, model_col).groupBy(*keys).agg(*[F.first(c).alias(c) for c in others], *_votes())
    return counts.select(*keys, *others, _voted())


def label_texts(rows: DataFrame, lexicon: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """(id, label) of every row of (id, text), repeats kept.

    Equal rows are counted together: all votes rise alike with the copies, so the label stays the same.
    """
    tokens = _explode_tokens(rows.withColumn("_key", _digest("text")), ["id", "_key"], "text", None)
    copies = F.count_if(F.coalesce(F.col("_pos"), F.lit(0)) == 0).alias("_copies")
    counts = _lookup(tokens, lexicon, model, None).groupBy("id", "_key").agg(copies, *_votes())
    return counts.select("id", _voted(), F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select("id", "label")


def token_table(texts: DataFrame, max_tokens: int = MAX_MODEL_TOKENS) -> DataFrame:
    """One row per token of each distinct normalised text, with code-point offsets.

    ``too_long`` marks every token of a text longer than the model input limit. Offsets come
    from a running sum of token lengths within the text; distinct texts are already
    partitioned by text, so the window adds no shuffle.
    """
    distinct = texts.select("text").distinct()
    toks = distinct.select("text", F.size(split_spaces(F.col("text"))).alias("_n"),
                           F.posexplode(split_spaces(F.col("text"))).alias("pos", "token"))
    before = Window.partitionBy("text").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("token") + 1).over(before), F.lit(0))
    return toks.select("text", F.col("pos").cast("int").alias("pos"), "token",
                       start.cast("int").alias("start"),
                       (start + F.length("token")).cast("int").alias("end"),
                       (F.col("_n") > max_tokens).alias("too_long"))


def route_models(df: DataFrame, routes: DataFrame, lang_col: str = "lang",
                 default: str = DEFAULT_MODEL) -> DataFrame:
    """Add ``model``: the route of the row's language code, exact match, else ``default``."""
    table = maybe_broadcast(routes.select(F.col("lang").alias("_lang"), F.col("model").alias("_model"))
                            .dropDuplicates(["_lang"]))
    joined = df.join(table, F.col(lang_col) == F.col("_lang"), "left")
    return joined.withColumn("model", F.coalesce(F.col("_model"), F.lit(default))).drop("_lang", "_model")


# ---------------------------------------------------------------- routed inference

Tagger = Callable[[list[str]], list[list[str]]]


def routed_inference(df: DataFrame, loader: Callable[[str], Tagger], key: str, id_col: str = "id",
                     text_col: str = "text", model_col: str = "model") -> DataFrame:
    """Tag each normalised text with its route's model: ``(id, model, tokens, tags)``.

    ``loader(model_name)`` returns a callable from a list of texts to their tag lists (one
    tag per space-separated token). Each Arrow batch is split by model, so every model sees
    batched input. ``key`` names the set of models that ``loader`` serves: a Python worker
    loads each model once and keeps it for later tasks and jobs with the same key; another
    key replaces the set. The worker code is self-contained, so executors need no copy of
    this package.
    """
    def run(batches):
        import sys

        import pandas as pd

        kept = sys.__dict__.setdefault("_routed_taggers", {})
        if key not in kept:
            kept.clear()
        taggers = kept.setdefault(key, {})
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for model, part in pdf.groupby(model_col, sort=False):
                if model not in taggers:
                    taggers[model] = loader(model)
                texts = part[text_col].fillna("").tolist()
                out.append(pd.DataFrame({
                    id_col: part[id_col].to_numpy(), model_col: model,
                    "tokens": [t.split(" ") if t else [] for t in texts], "tags": taggers[model](texts)}))
            yield pd.concat(out, ignore_index=True)

    id_type = df.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, {model_col} string, tokens array<string>, tags array<string>"
    return df.select(id_col, text_col, model_col).mapInPandas(run, schema)


def save_lexicon(lexicon: DataFrame) -> str:
    """Write the lexicon of all models to the shared work folder, for ``lexicon_loader``; returns its path."""
    path = new_run_dir(lexicon.sparkSession, "lexicon-models")
    model_lexicon(lexicon, None).repartitionByRange("model", "token").sortWithinPartitions("model").write.parquet(path)
    return path


def lexicon_loader(path: str) -> Callable[[str], Tagger]:
    """A loader of saved lexicons, which stand in for neural taggers in routed inference.

    Each worker reads the rows of the models it meets from shared storage; none pass through
    the driver. The storage must be one that pyarrow opens (local or mounted, HDFS, S3).
    """
    def load(model: str) -> Tagger:
        import re

        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        storage, folder = FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", path)))
        rows = pq.read_table(folder, columns=["token", "tag"], filters=[("model", "=", model)], filesystem=storage)
        table = dict(zip(rows["token"].to_pylist(), rows["tag"].to_pylist()))

        def tag(texts: list[str]) -> list[list[str]]:
            return [[table.get(tok, "O") for tok in text.split(" ")] if text else [] for text in texts]

        return tag

    return load
