"""Find phrases whose words occur together far more often than apart.

Phrases are counted in two passes: first single words and pairs, then longer phrases in which each pair is frequent.
The frequent ones are then read in two orders. In the order of their words, a phrase comes after its own beginnings,
so one pass knows the counts of them all; in the order of their words from last to first, it comes after its endings.
A merge join of both streams gives the counts on both sides of every cut, and shows which phrases only occur inside a longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialsense.llm.common import read_documents, stored

LONGEST = 5
UNKNOWN = "und"
#: The filter of frequent pairs: bits per pair, and the limits of its size in bits. The largest is 32 MB; beyond it
#: more phrases pass and are counted, with the same result.
BITS_PER_PAIR, LEAST_BITS, MOST_BITS = 32, 1 << 20, 1 << 28
#: Bytes of text whose phrases a task counts at a time, before Spark adds the counts up.
SLICE = 1 << 21
#: Bits in one row of Spark's bitmap functions.
BITMAP = 1 << 15

# What each byte is: part of a word, a blank, or the end of a piece.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of up to ``SLICE`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64))
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE, "right")))
            yield batch.slice(start, end - start)
            start = end


class _Words:
    """The words of a batch of texts: ``ids`` into ``names``, and for each word how many follow it in its piece."""

    def __init__(self, batch: pa.RecordBatch):
        texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]]
        ends = ends - ends[0]
        kind = _KIND[data]
        # A word ends where its text does, even if the next text starts with a letter.
        joined = np.append(kind == 0, False)
        before = np.append(False, joined[:-1])
        before[ends] = False
        starts = np.flatnonzero(joined & ~before)
        after = np.append(joined[1:], False)
        after[ends[ends > 0] - 1] = False
        lengths = np.flatnonzero(joined & ~after) + 1 - starts
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[kind == 0])]).dictionary_encode()
        self.names, self.ids = words.dictionary, words.indices.to_numpy().astype(np.int64)
        text = np.searchsorted(ends, starts, "right") - 1
        langs = pc.fill_null(batch.column("lang").cast(pa.string()), UNKNOWN).dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[text].astype(np.int64)
        piece = np.searchsorted(np.flatnonzero(kind == 2), starts) + text
        last = np.searchsorted(piece, piece, "right") - 1
        self.following = last - np.arange(len(starts))


def _counted(words: _Words, size: int, at: np.ndarray) -> pa.RecordBatch:
    """The distinct phrases of ``size`` words that start at the places ``at``, with their counts."""
    code = words.lang[at]
    for k in range(size):
        code = np.unique(code * len(words.names) + words.ids[at + k], return_inverse=True)[1] if k else code * len(words.names) + words.ids[at]
    _, first, counts = np.unique(code, return_index=True, return_counts=True)
    first = at[first]
    parts = [words.names.take(pa.array(words.ids[first + k])) for k in range(size)]
    phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size else pa.array([""] * len(first), pa.large_string())
    return pa.RecordBatch.from_arrays([words.langs.take(pa.array(words.lang[first])), pa.array(np.full(len(first), size, np.int32)), phrase.cast(pa.string()), pa.array(counts)],
                                      ["lang", "size", "phrase", "n"])


def _short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of up to two words. The one of none counts all words."""
    for batch in _slices(batches):
        words = _Words(batch)
        for size in range(3):
            yield _counted(words, size, np.flatnonzero(words.following >= size - 1))


def _long(shared, bits: int, longest: int):
    """Phrases of three words or more in which each pair passes the filter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words = _Words(batch)
            hashes, langs = (np.array([xxhash.xxh64_intdigest(name, 42) for name in names.to_pylist()] or [0], np.uint64) for names in (words.names, words.langs))
            left = hashes[words.ids]
            # The last word ends a piece, so what comes around to it doesn't matter.
            bit = (left ^ (np.roll(left, -1) >> np.uint64(13)) ^ (langs[words.lang] >> np.uint64(29))) & np.uint64(bits - 1)
            pair = (words.following > 0) & ((shared.value[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
            chain = pair
            for size in range(3, longest + 1):
                chain = np.roll(chain, -1) & pair
                yield _counted(words, size, np.flatnonzero(chain))
    return count


def _pair_filter(pairs: DataFrame) -> tuple[np.ndarray, int]:
    """A bit for each pair of words, chosen by their hashes, and the number of bits."""
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (pairs.count() * BITS_PER_PAIR).bit_length()))
    left, right = (F.xxhash64(F.substring_index("phrase", " ", side)) for side in (1, -1))
    mixed = left.bitwiseXOR(F.shiftrightunsigned(right, 13)).bitwiseXOR(F.shiftrightunsigned(F.xxhash64("lang"), 29))
    rows = pairs.select((mixed.bitwiseAND(F.lit(bits - 1)) + 1).alias("bit"))
    maps = rows.groupBy(F.bitmap_bucket_number("bit").alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("map"))
    found = np.zeros(bits // 8, np.uint8)
    for row in maps.toLocalIterator():
        found[(row["at"] - 1) * BITMAP // 8:row["at"] * BITMAP // 8] = np.frombuffer(row["map"], np.uint8)
    return found, bits


def count_phrases(docs: DataFrame, least: int, longest: int = LONGEST) -> DataFrame:
    """(lang, size, phrase, n) of the phrases of up to ``longest`` words that occur ``least`` times or more.

    Words end at blanks and tabs, phrases also at punctuation and line ends; A-Z are in lower case. Overlapping
    occurrences all count. The empty phrase counts all words. A null text has none, and a null lang is ``und``.
    """
    def frequent(rows: DataFrame) -> DataFrame:
        return rows.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))

    form = "lang string, size int, phrase string, n long"
    texts = docs.select("lang", "text")
    short = stored(frequent(texts.mapInArrow(_short, form)), "short-phrases")
    found, bits = _pair_filter(short.where("size = 2"))
    shared = docs.sparkSession.sparkContext.broadcast(found)
    return stored(short.unionAll(frequent(texts.mapInArrow(_long(shared, bits, longest), form))), "phrases")


def _begun(phrases: DataFrame, words: Column, longest: int, name: str) -> DataFrame:
    """Add the array ``name``: the counts of the first word, the first two, and so on, of the array ``words``.

    The phrases are sorted by these words over all partitions, so each follows its beginnings, and of the phrases
    of some size before it, the last one is its beginning. What a partition needs of earlier ones is one row.
    """
    ranged = stored(phrases.withColumn("words", words).repartitionByRange("lang", "words").withColumn("part", F.spark_partition_id()), "phrase-order")
    sizes = range(1, longest)
    last = ranged.groupBy("part").agg(*[F.max(F.when(F.col("size") == k, F.struct("lang", "words", "n"))).alias(f"last{k}") for k in sizes])
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("part", *[F.last(f"last{k}.n", ignorenulls=True).over(before).alias(f"carried{k}") for k in sizes])
    so_far = Window.partitionBy("part").orderBy("lang", "words").rowsBetween(Window.unboundedPreceding, 0)
    counts = [F.coalesce(F.last(F.when(F.col("size") == k, F.col("n")), ignorenulls=True).over(so_far), f"carried{k}") for k in sizes]
    return (ranged.join(F.broadcast(carried), "part").withColumn(name, F.array(*counts))
            .select(*phrases.columns, F.slice(name, F.lit(1), F.greatest(F.col("size") - 1, F.lit(0))).alias(name)))


def score(size: Column, n: Column, total: Column, left: Column, right: Column, longest: int) -> Column:
    """(score, cut, l, r) of the lowest-scoring cut: 1000 n total / (l r), rounded down, in exact arithmetic."""
    def exact(count: Column) -> Column:
        return count.cast("decimal(16,0)")

    cuts = []
    for k in range(1, longest):
        l, r = F.get(left, F.lit(k - 1)), F.get(right, size - k - 1)
        value = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact(n) * exact(total), exact(l) * exact(r))
        cuts.append(F.when(size > k, F.struct(value.alias("score"), F.lit(k).alias("cut"), l.alias("l"), r.alias("r"))))
    return F.array_min(F.array(*cuts))


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000, longest: int = LONGEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two words or more.

    ``a`` counts the phrase, ``n`` all words, ``l`` and ``r`` the two sides of the cut that scores lowest. Phrases
    that occur fewer than ``least`` times, or only ever inside a longer phrase, are left out.
    """
    phrases = count_phrases(docs, least, longest)
    totals = phrases.where("size = 0").select("lang", F.col("n").alias("total"))
    phrases = phrases.where("size > 0")
    words = F.split("phrase", " ")
    left = _begun(phrases, words, longest, "left")
    right = _begun(phrases, F.reverse(words), longest, "right").select("lang", "phrase", "right")
    both = stored(left.hint("merge").join(right, ["lang", "phrase"]).where("size > 1"), "phrase-sides")
    # A phrase occurs only inside longer ones if one more word, before or after it, leaves its count the same.
    without_last = F.regexp_replace("phrase", " [^ ]*$", "")
    without_first = F.regexp_replace("phrase", "^[^ ]* ", "")
    inner = (both.where(F.element_at("left", -1) == F.col("n")).select("lang", without_last.alias("phrase"))
             .unionAll(both.where(F.element_at("right", -1) == F.col("n")).select("lang", without_first.alias("phrase"))))
    scored = (both.join(inner, ["lang", "phrase"], "left_anti").join(totals, "lang")
              .withColumn("s", score(F.col("size"), F.col("n"), F.col("total"), F.col("left"), F.col("right"), longest)))
    best = Window.partitionBy("lang").orderBy(F.desc("s.score"), F.desc("n"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "s.l", "s.r", F.col("total").alias("n"), "s.score"))


def mine_document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language in all documents."""
    return mine_phrases(read_documents(spark, tables_dir))
