"""Cut long passages that occur more than once, down to the byte.

Sorting every suffix of a large corpus is out of reach, so only suffixes that start at anchors are sorted.
An anchor is the 100-byte string with the least hash among those of a 400-byte window: equal windows have
equal anchors at equal places. The suffixes behind the same anchor, in order, and the lengths of their common
prefixes make up an enhanced suffix array. A scan with a stack yields its tree of common-prefix intervals,
and each interval is tested for how far its members also agree to the left of the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialsense.llm.common import carried, read_documents, stored

#: Bytes of an anchor, and of text that is hashed at once.
ANCHOR, AT_ONCE = 100, 1 << 22
#: The surroundings of an anchor that one task sorts. Of more, parts are compared; to cut texts, their windows are hashed.
CROWD = 20_000
#: Groups over which the places of one anchor are dealt in a join.
SPREAD = 32
REPEATS = "anchor long, around long, left long, right long, repeat long"
_FACTOR = 0x9E3779B97F4A7C15 | 1
_PLACE = (1 << 28) - 1


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's factor and of its inverse, modulo 2 to the 64."""
    both = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def string_hashes(text: np.ndarray, length: int, powers: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on, from one running sum."""
    n = len(text)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[0][:n])])
    h = (sums[length:] - sums[:-length]) * powers[1][:n - length + 1]
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _least_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` keys, from running minima of blocks of that size in both directions."""
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def anchors(text: bytes, least: int, powers: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, place) of every anchor: for each window of ``least`` bytes the string of least hash, the last of equals."""
    data, hashes, places = np.frombuffer(text, np.uint8), [], []
    for start in range(0, max(len(data) - least + 1, 0), AT_ONCE):
        h = string_hashes(data[start:start + AT_ONCE + least - 1], ANCHOR, powers)
        keys = (h & ~np.uint64(_PLACE)) | (np.uint64(_PLACE) - np.arange(len(h), dtype=np.uint64))
        at = np.unique(np.uint64(_PLACE) - (_least_in_windows(keys, least - ANCHOR + 1) & np.uint64(_PLACE))).astype(np.int64)
        hashes.append(h[at])
        places.append(at + start)
    return (np.concatenate(hashes).view(np.int64), np.concatenate(places)) if hashes else (np.empty(0, np.int64), np.empty(0, np.int64))


def _find_anchors(least: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _powers(1 << 16)
        for batch in batches:
            rows, hashes, places = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                if len(text) >= least:
                    if len(powers[0]) < min(len(text), AT_ONCE + least):
                        powers = _powers(min(2 * len(text), AT_ONCE + least))
                    h, at = anchors(text, least, powers)
                    rows.append(np.full(len(h), row))
                    hashes.append(h)
                    places.append(at)
            if rows:
                of = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes)), *(batch.column(c).take(of) for c in ("text1", "text2", "row")), pa.array(np.concatenate(places))], ["anchor", "text1", "text2", "row", "at"])
    return find


def _cut_surroundings(least: int):
    """The text around each anchor, as far as windows that hold it reach; the same surroundings once per text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 200) for b in batches for i in range(0, b.num_rows, 200)):
            rows, made = [], []
            for row, (text, found) in enumerate(zip(batch.column("text").to_pylist(), batch.column("found").to_pylist())):
                seen: set[tuple[int, int]] = set()
                for f in found:
                    at = f["at"]
                    left, right = text[max(at - least + ANCHOR, 0):at], text[at:at + least]
                    around = xxhash.xxh3_64_intdigest(left + right, len(left)) - (1 << 63)
                    new = (f["anchor"], around) not in seen
                    seen.add((f["anchor"], around))
                    rows.append(row)
                    made.append((f["anchor"], at, around, left[::-1] if new else None, right if new else None))
            of = pa.array(rows, pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("text1").take(of), batch.column("text2").take(of), *columns], ["text1", "text2", "anchor", "at", "around", "before", "after"])
    return cut


def _matrix(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The strings as rows of ``width`` bytes, filled up with zeros, and their lengths."""
    joined = b"".join(s.ljust(width, b"\0") for s in strings)
    return np.frombuffer(joined, np.uint8).reshape(-1, width), np.fromiter(map(len, strings), np.int64, len(strings))


def _common(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row and the next."""
    differ = rows[1:] != rows[:-1]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(first, np.minimum(lengths[1:], lengths[:-1]))


def intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """(first, last, depth) of every common-prefix interval of a suffix array, inner ones first.

    ``common[i]`` is the length of the prefix that suffixes i and i + 1 share.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, -1]):
        first = i
        while stack and stack[-1][1] > depth:
            first, inner = stack.pop()
            yield first, i, inner
        if depth >= 0 and (not stack or stack[-1][1] < depth):
            stack.append((first, depth))


def repeats_at_anchor(before: list[bytes], common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(member, left, right): how far a member's text repeats before and from the anchor on, if ``least`` bytes in all.

    Of the intervals that hold a member only those count that agree further to the left than deeper ones.

    ``before`` has the members' text before the anchor, reversed, in the order of their suffixes.
    """
    order = np.array(sorted(range(len(before)), key=before.__getitem__))
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    lefts, lengths = _matrix(before, least - ANCHOR)
    furthest = np.full(len(before), -1)
    for first, last, depth in intervals(common.tolist()):
        members = first + np.argsort(rank[first:last + 1])
        shared = _common(lefts[members], lengths[members])
        # Whoever agrees most to the left is beside a member when sorted by the text before the anchor.
        left = np.maximum(np.append(shared, 0), np.append(0, shared))
        further = left > furthest[members]
        furthest[members[further]] = left[further]
        for i in np.flatnonzero(further & (left + depth >= least)):
            yield int(members[i]), int(left[i]), depth


def _scan(least: int, own: bool = False):
    """Scan the sorted suffixes of each group of an anchor. Rows come sorted by group and following text.

    With ``own``, only repeats that pick this anchor by themselves are listed. Others pick another one, and are listed there
    with all their occurrences; here the text around a repeat may have hidden some of them.
    """
    powers = _powers(2 * least)

    def picks(repeat: bytes, at: int) -> bool:
        return at in anchors(repeat, least, powers)[1]

    def compare(table: pa.Table) -> pa.RecordBatch:
        names, before = table.column("group").to_numpy(), table.column("before").to_pylist()
        around = table.column("around").to_numpy()
        after = table.column("after").to_pylist()
        rows, lengths = _matrix(after, least)
        common = _common(rows, lengths)
        ends = [*(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(names)]
        found = [(a + i, left, right) for a, b in zip([0, *ends], ends) if b - a > 1 for i, left, right in repeats_at_anchor(before[a:b], common[a:b - 1], least)]
        if own:
            found = [(i, left, right) for i, left, right in found if picks(before[i][:left][::-1] + after[i][:right], left)]
        of, left, right = (np.array([f[i] for f in found], np.int64) for i in range(3))
        passages = [xxhash.xxh3_64_intdigest(before[i][:a][::-1] + after[i][:b]) - (1 << 63) for i, a, b in found]
        return pa.RecordBatch.from_arrays([pa.array(table.column("anchor").to_numpy()[of]), pa.array(around[of]), pa.array(left), pa.array(right), pa.array(passages, pa.int64())], ["anchor", "around", "left", "right", "repeat"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            names = batch.column("group").to_numpy()
            inner = np.flatnonzero(names != names[-1]) if len(names) else []
            if rest and len(names) and rest[-1].column("group")[-1].as_py() != names[0]:
                yield compare(pa.Table.from_batches(rest))
                rest = []
            if len(inner):
                yield compare(pa.Table.from_batches([*rest, batch.slice(0, inner[-1] + 1)]))
                rest = []
                batch = batch.slice(inner[-1] + 1)
            rest += [batch] * (batch.num_rows > 0)
        if rest:
            yield compare(pa.Table.from_batches(rest))
    return scan


def _windows(least: int):
    """A digest of every window around an anchor."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 100) for b in batches for i in range(0, b.num_rows, 100)):
            made = [(r["anchor"], r["around"], left, xxhash.xxh3_128_digest(text[at:at + least])) for r in batch.to_pylist() for text in [r["before"][::-1] + r["after"]]
                    for at in range(len(text) - least + 1) for left in [len(r["before"]) - at]]
            yield pa.RecordBatch.from_arrays([pa.array([m[i] for m in made], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["anchor", "around", "left", "window"])
    return hashed


def _in_crowds(surroundings: DataFrame, least: int) -> DataFrame:
    """The same repeats as from a scan, from the counts of all windows, which no task has to hold together."""
    windows = surroundings.mapInArrow(_windows(least), "anchor long, around long, left long, window binary")
    # Around another anchor the same place would count again.
    same = ["anchor", "left", "window"]
    often = windows.groupBy(*same).count().where("count > 1").select(*same)
    return windows.join(often, same, "left_semi").select("anchor", "around", "left", (F.lit(least) - F.col("left")).alias("right"), F.xxhash64("window").alias("repeat"))


def _join_spread(rows: DataFrame, found: DataFrame, keys: list[str], by: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``found``, which has few rows a key, though one key may have a large share of ``rows``.

    The rows of a key are dealt over ``SPREAD`` groups by the columns ``by``, and ``found`` follows to those that exist.
    """
    dealt = rows.withColumn("_group", F.pmod(F.xxhash64(*by), F.lit(SPREAD)))
    groups = dealt.select(*keys, "_group").distinct().join(found, keys)
    return dealt.join(groups, [*keys, "_group"], how).drop("_group")


def _scanned(surroundings: DataFrame, least: int, group: Column, own: bool = False) -> DataFrame:
    return (surroundings.select(group.alias("group"), "anchor", "around", "before", "after").repartition("group").sortWithinPartitions("group", "after")
            .mapInArrow(_scan(least, own), REPEATS))


def _scanned_in_parts(surroundings: DataFrame, sizes: DataFrame, least: int, crowd: int) -> DataFrame:
    """The repeats of anchors with any number of surroundings: parts of up to about ``crowd`` are scanned pair by pair.

    Of what a member repeats with each part, the repeats that reach further on neither side than another one go.
    """
    parts = sizes.select("anchor", F.ceil(F.col("count") / crowd).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("around"), "parts").cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))
    dealt = surroundings.join(parts, "anchor").withColumn("own", own).select("anchor", "around", "before", "after", F.explode(pairs).alias("pair"))
    longest_first = Window.partitionBy("anchor", "around").orderBy(F.desc("right"), F.desc("left")).rowsBetween(Window.unboundedPreceding, -1)
    found = _scanned(dealt, least, F.xxhash64("anchor", "pair"), own=True).withColumn("further", F.max("left").over(longest_first))
    return found.where("further IS NULL OR left > further").drop("further")


def _around_anchors(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Where each anchor and its surroundings are; those found twice, as repeats; one copy of each; and how many an anchor has."""
    found = texts.select("text1", "text2", "row", "text").mapInArrow(_find_anchors(least), "anchor long, text1 long, text2 long, row long, at long")
    places = stored(found.groupBy("anchor", "text1", "text2", "at").agg(F.min("row").alias("row")), "anchors")
    repeated = places.groupBy("anchor").count().where("count > 1").select("anchor")
    of_text = _join_spread(places, repeated, ["anchor"], ["text1", "at"], "left_semi").groupBy("text1", "text2", "row").agg(F.collect_list(F.struct("anchor", "at")).alias("found"))
    around = texts.join(of_text, ["text1", "text2", "row"]).dropDuplicates(["text1", "text2", "row"]).select("text1", "text2", "text", "found")
    cut = stored(around.mapInArrow(_cut_surroundings(least), "text1 long, text2 long, anchor long, at long, around long, before binary, after binary"), "anchor-surroundings")
    # The same surroundings in two places repeat in full; one copy stands for them among the others.
    counts = cut.groupBy("anchor", "around").agg(F.count("at").alias("n"), F.max(F.length("before")).alias("left"), F.max(F.length("after")).alias("right"))
    whole = counts.where((F.col("n") > 1) & (F.col("left") + F.col("right") >= least)).select("anchor", "around", F.col("left").cast("long"), F.col("right").cast("long"), F.col("around").alias("repeat"))
    different = cut.where("before IS NOT NULL").select("anchor", "around", "before", "after").dropDuplicates(["anchor", "around"])
    return cut.select("text1", "text2", "anchor", "at", "around"), whole, different, counts.groupBy("anchor").count()


def _placed(places: DataFrame, repeats: DataFrame, *more: str) -> DataFrame:
    found = _join_spread(places, repeats, ["anchor", "around"], ["text1", "at"])
    return found.select("text1", "text2", (F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("end"), *more)


def _joined_pieces(pieces: DataFrame) -> DataFrame:
    """Put together the pieces of one repeat that were found at several anchors.

    Two pieces belong together if each occurrence of one is followed by the other, overlapping it at one distance.
    """
    members = pieces.groupBy("repeat").agg(F.count("start").alias("size"), F.bit_xor(F.xxhash64("text1", "text2")).alias("members"))
    sized = stored(_join_spread(pieces, members, ["repeat"], ["text1", "start"]), "repeat-pieces")
    in_text = Window.partitionBy("text1", "text2", "size", "members").orderBy("start", "end", "repeat")
    followed = sized.withColumn("next", F.lead(F.struct("repeat", "start")).over(in_text)).where(F.col("next.start") <= F.col("end"))
    shift = F.col("next.start") - F.col("start")
    links = (followed.groupBy("repeat", F.col("next.repeat").alias("following"), "size").agg(F.count(F.lit(1)).alias("n"), F.min(shift).alias("shift"), F.max(shift).alias("most"))
             .where("n = size AND shift = most AND repeat <> following"))
    # A piece has one link at most on either side, as all its occurrences take part.
    led = _join_spread(sized, members.select("repeat").join(links.select(F.col("following").alias("repeat"), F.lit(True).alias("goes_on")), "repeat", "left"), ["repeat"], ["text1", "start"])
    chain = F.count_if(F.col("goes_on").isNull()).over(in_text.rowsBetween(Window.unboundedPreceding, 0))
    return (led.withColumn("chain", chain).groupBy("text1", "text2", "size", "members", "chain")
            .agg(F.min_by("repeat", F.struct("start", "end", "repeat")).alias("repeat"), F.min("start").alias("start"), F.max("end").alias("end"))
            .select("repeat", "text1", "text2", "start", "end"))


def repeat_groups(texts: DataFrame, least: int = 400, crowd: int = CROWD) -> DataFrame:
    """(repeat, text1, text2, start, end): every occurrence of each maximal repeat, with one ``repeat`` for all of them.

    A maximal repeat is a string of at least ``least`` bytes that would lose an occurrence if it reached further.
    ``texts`` has (text1, text2, row, text): two hashes of a binary text, and one of its row. A text in
    several rows is compared once. An occurrence inside a longer repeat is listed with the longer one only, unless
    it reaches further on the other side. Occurrences that overlap in one text may be listed in pieces.
    """
    places, whole, different, sizes = _around_anchors(texts, least)
    repeats = _scanned_in_parts(different, sizes, least, crowd).unionAll(whole)
    return _joined_pieces(_placed(places, repeats, "repeat").select("repeat", "text1", "text2", "start", "end").distinct())


def repeated_passages(texts: DataFrame, least: int = 400, crowd: int = CROWD) -> DataFrame:
    """(text1, text2, start, end) of passages that cover all bytes of ``repeat_groups``, one per anchor."""
    places, whole, different, sizes = _around_anchors(texts, least)
    crowded = stored(sizes.where(F.col("count") > crowd).select("anchor"), "crowded-anchors")
    repeats = whole
    if not crowded.isEmpty():
        repeats = repeats.unionAll(_in_crowds(different.join(crowded, "anchor", "left_semi"), least))
        different = different.join(crowded, "anchor", "left_anti")
    repeats = repeats.unionAll(_scanned(different, least, F.col("anchor")))
    # All repeats of an anchor hold it, so together they are one passage.
    reach = repeats.groupBy("anchor", "around").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    return _placed(places, stored(reach, "anchor-repeats"))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same bytes as spans that neither overlap nor touch, in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.append(True, starts[1:] > reach[:-1])
    return starts[fresh], reach[np.append(fresh[1:], True)]


def _without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    """What is left of each text without its spans, the bytes removed, and the runs they form."""
    rows = []
    for text, found in zip(texts, spans):
        if found is None or not len(found):
            rows.append((text, 0, 0))
            continue
        starts, ends = merge_spans(*np.array([(s["start"], s["end"]) for s in found], np.int64).T)
        kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        rows.append((kept, len(text) - len(kept), len(starts)))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def cut_repeats(docs: DataFrame, least: int = 400, crowd: int = CROWD) -> DataFrame:
    """(doc, n_bytes, kept, n_removed, n_spans): each row of ``docs`` as a struct, and the UTF-8 bytes of its
    text without those in a string of ``least`` bytes that starts anywhere else too.

    Repeated rows are copies of one another, so nothing of a long text is left in either. A null text is
    empty. ``least`` must be above 100.
    """
    data = F.coalesce(docs["text"], F.lit("")).cast("binary")
    key = [F.xxhash64(data).alias("text1"), F.xxhash64(F.lit("text"), data).alias("text2")]
    texts = docs.select(*key, F.xxhash64("doc_id").alias("row"), data.alias("text"))
    copied = stored(texts.where(F.length("text") >= least).groupBy("text1", "text2").agg(F.count("row").alias("n"), F.max(F.length("text")).cast("long").alias("end")).where("n > 1"), "copied-texts")
    spans = repeated_passages(texts, least, crowd).unionAll(copied.select("text1", "text2", F.lit(0).cast("long").alias("start"), "end"))
    spans = stored(spans.groupBy("text1", "text2").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "repeated-spans")
    found = F.pandas_udf(_without, "kept binary, n_removed long, n_spans long")
    joined = carried(docs, *key, data.alias("data")).join(spans, ["text1", "text2"], "left")
    return joined.select("doc", F.length("data").cast("long").alias("n_bytes"), found("data", "spans").alias("f")).select("doc", "n_bytes", "f.*")


def cut_document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes before and removed, runs removed, and the digest of what is left, for every document."""
    found = cut_repeats(read_documents(spark, tables_dir))
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
