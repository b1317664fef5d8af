"""A tagger that also recognises names it never saw: an averaged perceptron over the forms of words.

Each token is tagged from its endings, beginning, shape, neighbours and the tag before it, left to right. Training
runs in rounds: every shard of a corpus goes through its sentences once, starting from the same weights, and the next
round starts from the mean of what the shards learned. Features are hashed to a fixed number of rows, so a model's size
depends on its tags only, however large the corpus is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialsense.operators.corpus import SENTENCE_KEY, corpus_models, fit_tag_vocab
from dialsense.operators.tagging import Tagger
from dialsense.session import new_run_dir

#: Rows of a model; a power of 2.
WIDTH = 1 << 18
ROUNDS = 6
#: About how many sentences one task learns from in a round.
SHARD = 10_000
#: The most tokens that are scored at once.
BLOCK = 1024
OUTSIDE = "O"


def shape(token: str) -> str:
    """The kinds of characters in a token, repeats put together: 'Aa' for 'Anna', '0-0' for '12-15'."""
    kinds = ("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in token[:40])
    return re.sub(r"(.)\1+", r"\1", "".join(kinds))


def _word_features(word: str) -> list[int]:
    """The rows of what a word says about itself (8), about the word after it (3) and about the one before it (3)."""
    low, form, end = word.lower(), shape(word), word[-3:]
    marks = ("", "w" + low, "1" + low[-1:], "2" + low[-2:], "3" + low[-3:], "4" + low[-4:], "5" + low[:3], "s" + form,
             "b" + word, "c" + form, "d" + end, "e" + word, "f" + form, "g" + end)
    return [crc32(m.encode()) & (WIDTH - 1) for m in marks]


def token_features(sentences: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of all ``sentences`` the rows of its features but the tag before it, and each sentence's length.

    Every different word is looked at once.
    """
    lengths = pc.list_value_length(sentences).to_numpy(zero_copy_only=False).astype(np.int64)
    words = sentences.flatten().dictionary_encode()
    of_word = np.array([_word_features(w) for w in [*words.dictionary.to_pylist(), "<", ">"]])
    own = words.indices.to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)[lengths > 0]
    before, after = np.roll(own, 1), np.roll(own, -1)
    before[ends - lengths[lengths > 0]], after[ends - 1] = len(of_word) - 2, len(of_word) - 1
    return np.hstack([of_word[own, :8], of_word[before, 8:11], of_word[after, 11:]]), lengths


class Perceptron:
    """``weights`` has a row for each feature and a column for each of ``tags``, the first of which is O."""

    def __init__(self, tags: list[str], weights: np.ndarray | None = None):
        self.tags = tags
        self.weights = np.zeros((WIDTH, len(tags)), np.float32) if weights is None else weights
        self._after = np.array([crc32(f"t{tag}".encode()) & (WIDTH - 1) for tag in ["", *tags]])

    def tag(self, sentences: pa.ListArray) -> pa.ListArray:
        """The tags of every sentence's tokens. All sentences take a step at a time, as a tag depends on the one before it."""
        rows, lengths = token_features(sentences)
        scores = np.empty((len(rows), len(self.tags)), np.float32)
        for i in range(0, len(rows), BLOCK):
            scores[i:i + BLOCK] = self.weights[rows[i:i + BLOCK]].sum(axis=1)
        offsets = np.append(0, np.cumsum(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        going = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
        found, best = np.empty(len(rows), np.int32), np.full(len(lengths), -1)
        for step, n in enumerate(going):
            at = offsets[longest_first[:n]] + step
            best = (scores[at] + self.weights[self._after[best[:n] + 1]]).argmax(axis=1)
            found[at] = best
        names = pa.DictionaryArray.from_arrays(pa.array(found), pa.array(self.tags, pa.string())).cast(pa.string())
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), names)

    def learned(self, sentences: pa.ListArray, tags: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(feature, tag, change) of the mean of the weights while going through ``sentences`` once, changing them at each mistake.

        Up to a mistake all tags before were right, so many tokens are tried at once and those after the first mistake again.
        """
        rows, lengths = token_features(sentences)
        names = tags.flatten().dictionary_encode()
        right = np.array([self.tags.index(t) for t in names.dictionary.to_pylist()], np.int64)[names.indices.to_numpy()]
        first = np.zeros(len(rows), bool)
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
        rows = np.column_stack([rows, self._after[np.where(first, 0, np.roll(right, 1) + 1)]])
        # Only the features that occur here can change.
        features = np.union1d(np.flatnonzero(np.bincount(rows.ravel(), minlength=WIDTH)), self._after)
        place = np.zeros(WIDTH, np.int64)
        place[features] = np.arange(len(features))
        rows, after, weights = place[rows], place[self._after], self.weights[features]
        late, at, size = np.zeros(weights.shape), 0, 1
        while at < len(rows):
            best = weights[rows[at:at + size]].sum(axis=1).argmax(axis=1)
            wrong = best != right[at:at + size]
            i = int(wrong.argmax())
            if not wrong[i]:
                at, size = at + size, min(2 * size, BLOCK)
                continue
            at, size, best = at + i + 1, i + 2, best[i]
            for row in rows[at - 1].tolist():  # a feature may occur twice
                weights[row, right[at - 1]] += 1
                weights[row, best] -= 1
                late[row, right[at - 1]] += at
                late[row, best] -= at
            if at < len(rows) and not first[at]:
                rows[at, -1] = after[best + 1]
        change = weights.astype(np.float64) - self.weights[features] - late / (len(rows) + 1)
        at, tag = np.nonzero(change)
        return features[at], tag, change[at, tag]


def _learner(start: Broadcast) -> Callable[[pa.Table], pa.Table]:
    """What one shard of a corpus changes in a round, from the weights in ``start``."""
    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place").combine_chunks()
        corpus = rows["corpus"][0].as_py()
        feature, tag, change = Perceptron(*start.value[corpus]).learned(*(rows[c].combine_chunks() for c in ("tokens", "tags")))
        return pa.table({"corpus": pa.array([corpus] * len(tag), pa.string()), "feature": pa.array(feature, pa.int32()), "tag": pa.array(tag, pa.int32()), "change": change})
    return learn


def train_taggers(sentences: DataFrame, rounds: int = ROUNDS, shard: int = SHARD) -> dict[str, Perceptron]:
    """A tagger for each corpus of ``sentences`` (corpus, split, tokens, tags, ...), learned from its train split.

    It gives the tags of that split, or only O if it has none.
    """
    spark = sentences.sparkSession
    tags: dict[str, list[str]] = {}
    for r in fit_tag_vocab(sentences).orderBy("tag").collect():
        tags.setdefault(r["corpus"], [OUTSIDE]).extend([r["tag"]] * (r["tag"] != OUTSIDE))
    taggers = {corpus: Perceptron(names) for corpus, names in tags.items()}
    train = sentences.where("split = 'train'")
    parts = {r["corpus"]: -(-r["count"] // shard) for r in train.groupBy("corpus").count().collect()}
    if not parts:
        return taggers
    of_corpus = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])
    dealt = train.withColumn("place", F.xxhash64(*SENTENCE_KEY)).withColumn("shard", F.pmod(F.col("place"), of_corpus[F.col("corpus")]))
    # Learning takes long for its few bytes, so small partitions must stay apart.
    dealt = dealt.select("corpus", "shard", "place", "tokens", "tags").repartition(2 * sum(parts.values()), "corpus", "shard")

    for _ in range(rounds):
        start = spark.sparkContext.broadcast({corpus: (t.tags, t.weights) for corpus, t in taggers.items()})
        learned = dealt.groupBy("corpus", "shard").applyInArrow(_learner(start), "corpus string, feature int, tag int, change double")
        for corpus, rows in learned.groupBy("corpus", "feature", "tag").agg(F.sum("change").alias("change")).toArrow().to_pandas().groupby("corpus"):
            taggers[corpus].weights[rows["feature"], rows["tag"]] += rows["change"] / parts[corpus]
        start.destroy()
    return taggers


def tag_sentences(sentences: DataFrame, taggers: dict[str, Perceptron]) -> DataFrame:
    """``sentences`` (corpus, tokens, ...) with the tags in ``pred`` that their corpus's tagger gives."""
    shared = sentences.sparkSession.sparkContext.broadcast({corpus: (t.tags, t.weights) for corpus, t in taggers.items()})

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {corpus: Perceptron(*model) for corpus, model in shared.value.items()}
        for batch in batches:
            for corpus in batch.column("corpus").unique():
                rows = batch.filter(pc.equal(batch.column("corpus"), corpus))
                yield rows.append_column("pred", own[corpus.as_py()].tag(rows.column("tokens")))
    return sentences.mapInArrow(tag, T.StructType([*sentences.schema.fields, T.StructField("pred", T.ArrayType(T.StringType()))]))


def save_taggers(sentences: DataFrame, taggers: dict[str, Perceptron]) -> str:
    """Write the taggers to the shared work folder, for ``tagger_loader``; returns the path.

    Each is saved under the models that its corpus trains.
    """
    spark, path = sentences.sparkSession, new_run_dir(sentences.sparkSession, "name-taggers")
    for corpus, tagger in taggers.items():
        at, tag = np.nonzero(tagger.weights)
        rows = pd.DataFrame({"feature": [*at, -1], "tag": [*(tagger.tags[t] for t in tag), OUTSIDE], "weight": [*tagger.weights[at, tag].astype(float), 0.0]})
        models = F.explode(F.coalesce(corpus_models(F.lit(corpus)), F.array(F.lit(corpus)))).alias("model")
        spark.createDataFrame(rows, "feature int, tag string, weight double").select(models, "*").write.mode("append").parquet(path)
    return path


def tagger_loader(path: str) -> Callable[[str], Tagger]:
    """A loader of saved taggers for ``model_tagging`` and ``routed_inference``.

    Each worker reads the models it meets from storage that pyarrow opens (local or mounted, HDFS, S3), and needs this package.
    """
    def load(model: str) -> Tagger:
        import pyarrow.parquet as pq
        from pyarrow.fs import FileSystem

        storage, folder = FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "/", path)))
        rows = pq.read_table(folder, columns=["feature", "tag", "weight"], filters=[("model", "=", model)], filesystem=storage).to_pandas()
        tags = [OUTSIDE, *sorted(set(rows["tag"]) - {OUTSIDE})]
        tagger, rows = Perceptron(tags), rows[rows["feature"] >= 0]
        tagger.weights[rows["feature"], rows["tag"].map(tags.index)] = rows["weight"]
        return lambda texts: tagger.tag(pa.array([text.split(" ") if text else [] for text in texts], pa.list_(pa.string()))).to_pylist()

    return load
