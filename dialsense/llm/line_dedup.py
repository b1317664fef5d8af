"""Remove lines that many documents share.

Two Bloom filters find the lines that may repeat: one holds every line seen, the other those seen
again. Tasks build both over their own documents; two parts merge to a filter of repeats that also
holds what both had seen. Only lines that pass the filter of repeats are shuffled, to be counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dialsense.llm.common import BLANKS, carried, read_documents, row_key, stored

_BLANKS = BLANKS.encode()
#: Bytes of a filter that travel as one row.
BLOCK = 1 << 16
#: Bits per document, and the limits of a filter's size in bits. The largest is 128 MB; beyond it more
#: lines pass the filter and are counted exactly, with the same result.
BITS_PER_DOCUMENT, LEAST_BITS, MOST_BITS = 64, 1 << 19, 1 << 30

LINE_DEDUP_SQL = """
WITH lines AS (
  SELECT doc_id, i, string_split(coalesce(text, ''), chr(10))[i] AS line
  FROM documents, unnest(range(1, len(string_split(coalesce(text, ''), chr(10))) + 1)) AS t(i)
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), frequent AS (
  SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(f.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (WHERE f.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN frequent f USING (key)
GROUP BY doc_id
"""


def line_keys(text: bytes | None) -> list[bytes]:
    """Each line without outer white space, with A-Z in lower case."""
    return [line.strip(_BLANKS) for line in (text or b"").lower().split(b"\n")]


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _probes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two bit positions for each 64-bit hash, in two rows."""
    return np.stack([hashes & np.uint64(bits - 1), (hashes >> np.uint64(32)) & np.uint64(bits - 1)]).astype(np.int64)


def _has(bitmap: np.ndarray, probes: np.ndarray) -> np.ndarray:
    return ((bitmap[probes >> 3] >> (probes & 7).astype(np.uint8)) & 1).all(axis=0)


def _put(bitmap: np.ndarray, probes: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, (probes >> 3).ravel(), np.left_shift(1, probes & 7).astype(np.uint8).ravel())


def _seen(bits: int):
    """Both filters over the documents of one task, as rows of blocks that have a bit set."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            keys = [xxhash.xxh64_intdigest(k) for text in _texts(batch) for k in set(line_keys(text)) if k]
            hashes, counts = np.unique(np.array(keys, np.uint64), return_counts=True)
            probes = _probes(hashes, bits)
            _put(twice, probes[:, (counts > 1) | _has(once, probes)])
            _put(once, probes)
        size = min(BLOCK, bits // 8)
        for at in range(0, bits // 8, size):
            if once[at:at + size].any():
                yield pa.RecordBatch.from_pydict({"block": pa.array([at // size], pa.int32()), "once": [once[at:at + size].tobytes()], "twice": [twice[at:at + size].tobytes()]})
    return build


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: what either part saw again, or both parts saw."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = (np.frombuffer(row[c], np.uint8) for c in ("once", "twice"))
            had_once, had_twice = merged.get(row["block"], (np.uint8(0), np.uint8(0)))
            merged[row["block"]] = once | had_once, twice | had_twice | (once & had_once)
    for block, (_, twice) in merged.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "twice": [twice.tobytes()]})


def repeat_filter(docs: DataFrame, bits: int) -> np.ndarray:
    """The filter of lines that may be in two documents or more; its size is ``bits`` / 8 bytes."""
    parts = docs.select("text").mapInArrow(_seen(bits), "block int, once binary, twice binary")
    merged = parts.repartition("block").mapInArrow(_merge, "block int, twice binary")
    bitmap, size = np.zeros(bits // 8, np.uint8), min(BLOCK, bits // 8)
    for row in merged.toLocalIterator():
        bitmap[row["block"] * size:(row["block"] + 1) * size] = np.frombuffer(row["twice"], np.uint8)
    return bitmap


def _suspects(shared, bits: int, names: list[str]):
    """The named columns, line and places for each line of a document that passes the filter."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, places = [], [], []
            for row, text in enumerate(_texts(batch)):
                at: dict[bytes, list[int]] = {}
                for i, key in enumerate(line_keys(text)):
                    if key:
                        at.setdefault(key, []).append(i)
                rows += [row] * len(at)
                keys += at
                places += at.values()
            hits = np.flatnonzero(_has(shared.value, _probes(np.fromiter(map(xxhash.xxh64_intdigest, keys), np.uint64, len(keys)), bits)))
            of = pa.array([rows[i] for i in hits], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name).take(of) for name in names], pa.array([xxhash.xxh3_128_digest(keys[i]) for i in hits], pa.binary()),
                 pa.array([places[i] for i in hits], pa.list_(pa.int32()))], [*names, "line", "places"])
    return probe


@F.pandas_udf(StringType())
def _without(texts: pd.Series, places: pd.Series) -> pd.Series:
    """The texts without the lines at the given places."""
    def kept(text: str | None, drop) -> str | None:
        if drop is None:
            return text
        gone = set(drop)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    return pd.Series([kept(t, p) for t, p in zip(texts, places)], dtype=object)


def drop_shared_lines(docs: DataFrame, least_documents: int = 10, filter_bits: int | None = None, keep_first: bool = False) -> DataFrame:
    """(doc, kept, n_lines, n_dropped): each row of ``docs`` as a struct, and its text without the lines
    found in at least ``least_documents`` documents.

    Lines match if they are equal after stripping white space at both ends and lower-casing A-Z; empty
    ones never match. Each row counts as a document, repeated rows too. A null text is one empty line.

    With ``keep_first`` the first occurrence of each such line stays: the one with the least ``doc_id``, null
    being the last, and of those the earliest in its text. Rows that repeat with id and text both keep it.
    """
    spark = docs.sparkSession
    bits = filter_bits or min(MOST_BITS, max(LEAST_BITS, 1 << (docs.count() * BITS_PER_DOCUMENT).bit_length()))
    shared = spark.sparkContext.broadcast(repeat_filter(docs, bits))
    key = row_key(docs["doc_id"], docs["text"])
    names, ids = ["key1", "key2"], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " if keep_first else ""
    suspects = stored(docs.select(*key, *["doc_id"] * keep_first, "text").mapInArrow(
        _suspects(shared, bits, names + ["doc_id"] * keep_first), f"key1 long, key2 long, {ids}line binary, places array<int>"), "suspect-lines")
    first = [F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.col("places")[0].alias("place"), *names)).alias("first")] * keep_first
    frequent = stored(suspects.groupBy("line").agg(F.count("*").alias("count"), *first).where(F.col("count") >= least_documents).drop("count"), "frequent-lines")
    found = suspects.join(frequent, "line")
    if keep_first:
        is_first = (F.col("key1") == F.col("first.key1")) & (F.col("key2") == F.col("first.key2"))
        found = found.withColumn("places", F.when(is_first, F.slice("places", 2, F.size("places"))).otherwise(F.col("places")))
    drops = (found.groupBy("key1", "key2")
             .agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("places")))
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    joined = carried(docs, *key).join(stored(drops, "dropped-lines"), ["key1", "key2"], "left")
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return joined.select("doc", _without(F.col("doc.text"), F.col("places")).alias("kept"), n_lines.cast("long").alias("n_lines"),
                         F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"))


def without_shared_lines(docs: DataFrame, least_documents: int = 10) -> DataFrame:
    """``docs`` with the shared lines cut from ``text`` and, if there is such a column, ``n_chars`` counted anew."""
    made = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return drop_shared_lines(docs, least_documents).select(*[made.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def dedup_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and dropped, and the digest of what is left, for every document."""
    found = drop_shared_lines(read_documents(spark, tables_dir))
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
