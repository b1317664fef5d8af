"""Group near-duplicate documents by 64-bit SimHash fingerprints that differ in few bits.

The bits are grouped into parts, correlated bits together. If two fingerprints differ in at most T bits
and the parts' thresholds plus one add up to T + 1, then in some part they differ in no more bits than its
threshold. Dynamic programming picks the thresholds with the fewest expected candidates and probes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialsense.llm.common import carried, read_documents, row_key, stored
from dialsense.llm.components import connected

BITS = 64
#: Numbers of parts to choose from, and what sending one probe costs in comparisons.
PARTS, PROBE_COST = (2, 3, 4), 2
#: A part's value with more distinct fingerprints than this isn't compared pair by pair.
CROWD = 50_000


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The bits set in over half the XXH64 hashes of a text's word shingles; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    counts = _bits(hashes).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _bits(prints: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each 64-bit number, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, key1, key2, print) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t, shingle) for t in batch.column("text").cast(pa.binary()).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(prints.view(np.int64))], ["doc_id", "key1", "key2", "print"])
    key = row_key(docs["doc_id"], docs["text"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *key, "text").mapInArrow(run, "doc_id long, key1 long, key2 long, print long")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many of them have bits i and j both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(total.ravel().astype(np.int64))], ["at", "n"])
    sums = prints.select("print").mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    both = np.zeros(BITS * BITS)
    for row in sums:
        both[row["at"]] = row["n"]
    return prints.count(), both.reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of near equal size, each grown from one bit by those most correlated with it."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(share * (1 - share))
    alike = np.abs(both / max(n, 1) - np.outer(share, share)) / np.maximum(np.outer(spread, spread), 1e-9)
    left, groups = list(range(BITS)), []
    for i in range(parts):
        size = (BITS * (i + 1)) // parts - (BITS * i) // parts
        group = [max(left, key=lambda b: alike[b, left].sum())]
        while len(group) < size:
            group.append(max((b for b in left if b not in group), key=lambda b: alike[b, group].sum()))
        left = [b for b in left if b not in group]
        groups.append(sorted(group))
    return groups


def _mask(bits: tuple[int, ...] | list[int]) -> int:
    """The bits as a signed 64-bit number."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def part_values(prints: DataFrame, groups: list[list[int]]) -> DataFrame:
    """(part, value, count) of the values that several fingerprints have in a part."""
    values = F.array(*[F.struct(F.lit(i).alias("part"), F.col("print").bitwiseAND(F.lit(_mask(g))).alias("value")) for i, g in enumerate(groups)])
    return prints.select(F.explode(values).alias("v")).select("v.*").groupBy("part", "value").count().where("count > 1")


def within(differ: np.ndarray, most: int) -> np.ndarray:
    """Chances that at most 0, 1, ... ``most`` of some bits differ, given each bit's chance."""
    chances = np.zeros(most + 1)
    chances[0] = 1
    for p in differ:
        chances[1:] = chances[1:] * (1 - p) + chances[:-1] * p
        chances[0] *= 1 - p
    return np.cumsum(chances)


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of at least -1 (part unused) that add up, each plus one, to ``distance`` + 1 at least cost.

    ``costs[i][t]`` is what part i costs with threshold t.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance - used + 1):
                total = cost + (part[t] if t >= 0 else 0.0)
                if used + t + 1 not in step or total < step[used + t + 1][0]:
                    step[used + t + 1] = total, [*chosen, t]
        best = step
    return best[distance + 1]


def plan_parts(prints: DataFrame, distance: int) -> tuple[dict[int, tuple[list[int], int]], DataFrame]:
    """The parts to use, as number: (bits, threshold), from statistics of all fingerprints, and their ``part_values``."""
    n, both = bit_statistics(prints)
    share = np.diag(both) / max(n, 1)
    choices = [group_bits(n, both, parts) for parts in PARTS]
    every = [g for groups in choices for g in groups]
    values = stored(part_values(prints, every), "part-values")
    equal = {r["part"]: r["pairs"] for r in values.groupBy("part").agg(F.sum(F.expr("count * (count - 1) / 2")).alias("pairs")).collect()}
    plans, at = [], 0
    for groups in choices:
        costs = []
        for bits in groups:
            chances = within(2 * share[bits] * (1 - share[bits]), distance)
            pairs = max(equal.get(at, 0), n * n / 2 * chances[0]) * chances / max(chances[0], 1e-300)
            probes = np.cumsum([comb(len(bits), t) for t in range(distance + 1)]) * n * PROBE_COST
            costs.append((pairs + probes).tolist())
            at += 1
        cost, thresholds = allocate(costs, distance)
        plans.append((cost, {at - len(groups) + i: (g, t) for i, (g, t) in enumerate(zip(groups, thresholds)) if t >= 0}))
    return min(plans, key=lambda p: p[0])[1], values


def _flips(bits: list[int] | range, most: int) -> list[int]:
    """Masks of up to ``most`` of the bits, none first."""
    return [_mask(c) for t in range(most + 1) for c in combinations(bits, t)]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the components of a[i] and b[i] are joined, for all i; each label is its component's least place."""
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]
    return label


def _linked(distance: int):
    """Compare the fingerprints that share a part and value; each is linked to its component's first only."""
    def compare(part: np.ndarray, value: np.ndarray, prints: np.ndarray, probe: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.r_[True, (part[1:] != part[:-1]) | (value[1:] != value[:-1])])
        label, at, step = np.arange(len(group)), np.arange(len(group)), 1
        while len(at := at[at + step < len(group)]) and len(at := at[group[at] == group[at + step]]):
            near = at[(np.bitwise_count(prints[at].view(np.uint64) ^ prints[at + step].view(np.uint64)) <= distance) & ~(probe[at] & probe[at + step])]
            label, step = _join(label, near, near + step), step + 1
        linked = np.flatnonzero(prints != prints[label])
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[label[linked]])], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            now = now if rest is None else [np.concatenate(x) for x in zip(rest, now)]
            last = np.flatnonzero((now[0] != now[0][-1]) | (now[1] != now[1][-1])) if len(now[0]) else []
            cut = last[-1] + 1 if len(last) else 0
            if cut:
                yield compare(*[c[:cut] for c in now])
            rest = [c[cut:] for c in now]
        if rest is not None and len(rest[0]):
            yield compare(*rest)
    return link


def _link_crowds(rows: DataFrame, distance: int) -> DataFrame:
    """Links within crowded values, in time that grows with their rows and not with their pairs.

    Two fingerprints at most ``distance`` bits apart meet in a number that one reaches by flipping up to
    half as many bits (rounded down) and the other by the rest. Whoever reaches a number is linked to the
    least that does so by the smaller half. For 3 bits at most 2081 fingerprints reach the same number.
    """
    half = distance // 2
    flips = F.array(*[F.struct(F.lit(f).alias("flip"), F.lit((f % (1 << BITS)).bit_count() <= half).alias("near")) for f in _flips(range(BITS), distance - half)])
    met = rows.select("*", F.explode(flips).alias("f")).withColumn("at", F.col("print").bitwiseXOR(F.col("f.flip")))
    stars = met.groupBy("part", "value", "at").agg(F.min(F.when(F.col("f.near"), F.col("print"))).alias("b"), F.collect_set("print").alias("members"))
    return stars.where("b IS NOT NULL AND size(members) > 1").select(F.explode("members").alias("a"), "b").where("a <> b").distinct()


def _compare(rows: DataFrame, distance: int) -> DataFrame:
    dealt = rows.select("part", "value", "print", "probe").repartition("part", "value").sortWithinPartitions("part", "value")
    return dealt.mapInArrow(_linked(distance), "a long, b long")


def near_links(prints: DataFrame, distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``distance`` bits apart, without all pairs."""
    parts, values = plan_parts(prints, distance)
    rows = reduce(DataFrame.unionAll, [
        prints.select(F.lit(i).alias("part"), "print", F.posexplode(F.array(*map(F.lit, _flips(bits, threshold)))).alias("nth", "flip"))
        .select("part", F.col("print").bitwiseAND(F.lit(_mask(bits))).bitwiseXOR(F.col("flip")).alias("value"), "print", (F.col("nth") > 0).alias("probe"))
        for i, (bits, threshold) in parts.items()])
    crowded = stored(values.where((F.col("count") > crowd) & F.col("part").isin(*parts)).select("part", "value"), "crowded-values")
    if crowded.isEmpty():
        return _compare(rows, distance)
    apart = _compare(rows.join(crowded, ["part", "value"], "left_anti"), distance)
    return apart.unionAll(_link_crowds(rows.join(crowded, ["part", "value"], "left_semi"), distance))


def near_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """(doc_id, key1, key2, print, component_id) of every row: the least doc_id of all documents reached
    by links between fingerprints at most ``distance`` bits apart.

    Equal fingerprints are linked, those of texts without words (0) too. Null ids are never the least;
    a component of null ids alone has a null component_id.
    """
    rows = stored(fingerprints(docs, shingle), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected(near_links(prints, distance)).withColumnRenamed("node", "print")
    rooted = stored(prints.join(roots, "print", "left").select("print", "first_id", F.coalesce("root", "print").alias("root")), "fingerprint-roots")
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(stored(rooted.join(least, "root").select("print", "root", "component_id"), "fingerprint-components"), "print")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the least doc_id."""
    groups = near_groups(docs, shingle, distance)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key1", "key2")
    kept = stored(groups.groupBy("root").agg(F.min(order).alias("o")).select("o.key1", "o.key2"), "kept-rows")
    rows = carried(docs, *row_key(docs["doc_id"], docs["text"])).join(kept, ["key1", "key2"])
    first = F.row_number().over(Window.partitionBy("key1", "key2").orderBy(F.lit(1)))
    return rows.withColumn("nth", first).where("nth = 1").select("doc.*")


def group_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_groups(read_documents(spark, tables_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
