"""Group spelling variants: words one letter apart from a more frequent word.

Two words that differ by one letter agree in their first half or in the rest of it, so only words that share a
half are compared. They are compared by a bit-sliced index: for each position and letter, the set of words with
that letter there, one bit a word. Going through a word's letters, a few bit operations keep four such sets for all
words of a block at once: those that agree so far, and those that agree but for one letter replaced, missing or added.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.llm.common import read_documents, stored

#: Shortest word, and fewest occurrences, for a word to count; a lone typo has fewer.
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: Letters of the words that one block compares with one another: groups of fewer share a block, larger ones are split.
SMALL_BLOCK, LARGE_BLOCK = 1 << 14, 1 << 16
#: Words looked up at a time in a block.
LOOKUPS = 1024
RUNS = re.compile("[a-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _add_typos(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each batch with their counts, after some lost a letter."""
    for batch in batches:
        counts: Counter[str] = Counter()
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for run, n in Counter(RUNS.findall((text or "").translate(LOWER))).items():
                sum_ = crc32(run.encode(), start)
                at = sum_ % len(run)
                counts[run if sum_ % 97 else run[:at] + run[at + 1:]] += n
        yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def words_with_typos(docs: DataFrame) -> DataFrame:
    """(word, n): how often each letter run occurs, after about one in 97 of them lost a letter.

    Runs consist of A-Z, put in lower case, and of letters from À to ÿ; a null text has none. The checksum of
    ``doc_id``:run decides which runs lose a letter, and which one, so reruns agree. A null id counts as an empty one.
    """
    found = docs.select("doc_id", "text").mapInArrow(_add_typos, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The rows of ``words`` (word, n) that are long and frequent enough."""
    return words.where((F.length("word") >= least_letters) & (F.col("n") >= least_count))


def _bits(flags: np.ndarray) -> np.ndarray:
    """The last axis of a boolean array as 64-bit words, its length being a multiple of 64."""
    return np.packbits(flags, axis=-1, bitorder="little").view(np.uint64)


def _letters(words: list[str], width: int) -> np.ndarray:
    return np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), np.uint32).reshape(len(words), width)


def near_sets(asked: list[str], answers: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each asked word, the bit sets of answers one letter apart, and of those that share its first half.

    All words have ``length`` letters or one more, and one of two near words has ``length``.
    """
    width, spare = length + 1, -len(answers) % 64
    alphabet, codes = np.unique(np.concatenate([_letters(asked, width), _letters(answers, width)]), return_inverse=True)
    codes = codes.reshape(-1, width)
    of_asked, of_answers = codes[:len(asked)], np.pad(codes[len(asked):], ((0, spare), (0, 0)), constant_values=len(alphabet))
    # at[position + 1, letter]: the answers with that letter there; no answer has one before the first or after the last.
    at = np.zeros((width + 2, len(alphabet), of_answers.shape[0] // 64), np.uint64)
    for position in range(width):
        at[position + 1] = _bits(of_answers[:, position] == np.arange(len(alphabet))[:, None])
    is_short = _bits(np.array([len(w) == length for w in answers] + [False] * spare))
    is_long = _bits(np.array([len(w) > length for w in answers] + [False] * spare))
    near, same_half = (np.zeros((len(asked), at.shape[2]), np.uint64) for _ in range(2))
    lengths = np.array([len(w) for w in asked])
    for size in (length, width):
        rows_of_size = np.flatnonzero(lengths == size)
        for start in range(0, len(rows_of_size), LOOKUPS):
            rows = rows_of_size[start:start + LOOKUPS]
            same = np.full((len(rows), at.shape[2]), ~np.uint64(0))
            replaced, missing, added = (np.zeros_like(same) for _ in range(3))
            for i in range(size):
                if i == length // 2:
                    same_half[rows] = same
                letter = of_asked[rows, i]
                here = at[i + 1, letter]
                if size == length:
                    replaced = (replaced & here) | (same & ~here)
                    added = (added | same) & at[i + 2, letter]
                else:
                    missing = (missing & at[i, letter]) | same
                same &= here
            near[rows] = (replaced & is_short) | ((added | same) & is_long) if size == length else missing & is_short
    return near, same_half


def _compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """For the asked words of one block, how many answers are near and the most frequent of them."""
    asked = rows.filter(rows["asks"])["word"].to_pylist()
    answers = rows.filter(rows["answers"])
    if not asked or not len(answers):
        return
    near, same_half = near_sets(asked, answers["word"].to_pylist(), rows["length"][0].as_py())
    # Words that agree in both halves' letters meet in two blocks, but only one of them counts the pair.
    near &= same_half if rows["by_first"][0].as_py() else ~same_half
    counts = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
    found = np.flatnonzero(counts)
    # The words of a group are in order of rank, so the lowest bit of a set is its most frequent word.
    place = (near[found] != 0).argmax(axis=1)
    low = near[found, place]
    best = answers.take(place * 64 + np.bitwise_count((low & (~low + np.uint64(1))) - np.uint64(1)))
    yield pa.RecordBatch.from_arrays([pa.array([asked[i] for i in found], pa.string()), pa.array(counts[found]), best["word"].combine_chunks(), best["n"].combine_chunks()],
                                     ["word", "n_near", "best", "best_n"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of sorted rows group by group, small groups of one kind together."""
    rest: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        parts = rest if batch is None else [*rest, batch]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        length, by_first, whole, group = (table[c].to_numpy() for c in ("length", "by_first", "whole", "group"))
        kind_ends = np.append(np.flatnonzero((length[1:] != length[:-1]) | (by_first[1:] != by_first[:-1]) | (whole[1:] != whole[:-1])) + 1, len(table))
        ends = np.union1d(np.flatnonzero(group[1:] != group[:-1]) + 1, kind_ends)
        start = 0
        while start < len(table):
            least = start + max(1, SMALL_BLOCK // int(length[start])) if whole[start] else start + 1
            end = min(ends[min(np.searchsorted(ends, least), len(ends) - 1)], kind_ends[np.searchsorted(kind_ends, start, "right")])
            if end == len(table) and batch is not None:
                break
            yield from _compare(table.slice(start, end - start))
            start = end
        rest = table.slice(start).to_batches()


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best, best_n) for every word of ``words`` (word, n) that has another one letter apart.

    ``best`` is the near word of largest ``n``, the smallest of them in code-point order.
    """
    # A pair belongs to the length of its shorter word; each word may be the shorter or the longer one.
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    first = F.floor(F.col("length") / 2).cast("int")
    halves = F.explode(F.array(F.struct(F.lit(True).alias("by_first"), F.substring("word", F.lit(1), first).alias("half")),
                               F.struct(F.lit(False).alias("by_first"), F.right("word", F.col("length") - first).alias("half")))).alias("h")
    rows = words.select("word", "n", lengths).select("word", "n", "length", halves).select("word", "n", "length", "h.*")
    key = ["length", "by_first", "half"]
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") * F.col("length") / LARGE_BLOCK).cast("int").alias("parts")
    placed = rows.join(sizes.select(*key, parts), key).withColumn("own", F.pmod(F.xxhash64("word"), "parts").cast("int"))

    def role(i: Column, j: Column, asks: bool, answers: bool) -> Column:
        return F.struct(i.alias("i"), j.alias("j"), F.lit(asks).alias("asks"), F.lit(answers).alias("answers"))

    # The words of a large group are dealt into parts, and each part is compared with each.
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    roles = F.when(F.col("parts") == 1, F.array(role(F.lit(0), F.lit(0), True, True))).otherwise(
        F.concat(F.transform(others, lambda o: role(F.col("own"), o, True, False)), F.transform(others, lambda o: role(o, F.col("own"), False, True))))
    dealt = placed.select("word", "n", *key, (F.col("parts") == 1).alias("whole"), F.explode(roles).alias("r")).select(
        "word", "n", "length", "by_first", "whole", F.xxhash64("half", "r.i", "r.j").alias("group"), "r.asks", "r.answers")
    kind = ["length", "by_first", "whole", "group"]
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (dealt.repartition(tasks, *kind).sortWithinPartitions(*kind, F.desc("n"), "word")
             .mapInArrow(_blocks, "word string, n_near long, best string, best_n long"))
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word"))).alias("best")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
            .select("word", "n_near", F.col("best.word").alias("best"), (-F.col("best.less")).alias("best_n")))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) of ``forms`` (word, form), which has no cycle: the last word that its forms lead to.

    Each pass doubles the steps taken, so there are few.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        next_ = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(next_, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(next_, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every one of ``words`` (word, n), which are unique and not null.

    ``form`` is the most frequent word one letter apart, if it occurs at least ``times`` as often, and ``root`` the
    last word that the forms lead to. Words with the same root are one group.
    """
    words = stored(words, "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("best_n") >= times * F.col("n")
    formed = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best")).alias("form"),
                                F.when(is_form, F.col("best_n")).alias("form_n")), "forms")
    return (formed.join(follow(formed.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def group_document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variants among the words of all documents, into which typos have been put."""
    return group_variants(frequent_words(words_with_typos(read_documents(spark, tables_dir))))
