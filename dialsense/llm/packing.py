"""Pack tokenised documents into as few fixed-length sequences as possible.

Every partition packs its pieces by best fit, longest first, and compares its number of sequences with a
lower bound from dual-feasible functions. Where the two are equal the packing is proven optimal and stays;
partitions with a gap hand the pieces of their unfilled sequences to one another and pack again, until one
partition holds them all or their sequences become no fewer.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.llm.common import read_documents, stored

#: Words a worker remembers, and words encoded in one call.
REMEMBERED, AT_ONCE = 600_000, 1_000
#: Pieces that one partition packs together.
PIECES_PER_PARTITION = 200_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Ids of whole texts from remembered ids of their words.

    Holds for tokenizers that lower-case, drop white space and end each word with a ``</w>`` token.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        """Encode words of letters many at a time, cut at the tokens that end a word; others one by one."""
        ended = {w for w in words if w[-1:] in b".," and w[-2:-1].isalpha()}
        texts = {w: w.decode() for w in (words - ended).union([w[:-1] for w in ended], (b".", b",")) if w not in self.words}
        plain = [w for w, text in texts.items() if text.isalpha()]
        alone = [w for w, text in texts.items() if not text.isalpha()]
        groups = [plain[i:i + AT_ONCE] for i in range(0, len(plain), AT_ONCE)]
        for group, ids in zip(groups, self._encode([" ".join(texts[w] for w in group) for group in groups])):
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(group):
                blob, ends = ids.tobytes(), (4 * ends).tolist()
                self.words.update(zip(group, (blob[a:b] for a, b in zip([0, *ends], ends))))
            else:
                alone += group
        self.words.update(zip(alone, (ids.tobytes() for ids in self._encode([texts[w] for w in alone]))))
        self.words.update((w, self.words[w[:-1]] + self.words[w[-1:]]) for w in ended)

    def encode(self, texts: list[bytes | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        # Special tokens such as <|endoftext|> are told apart by case, all else is the same in lower case.
        split = [(text if b"<|" in text else text.lower()).split() for text in (t or b"" for t in texts)]
        new = set().union(*split).difference(self.words)
        self._learn(new)
        for words in split:
            yield b"".join(map(self.words.__getitem__, words))
        if len(self.words) > REMEMBERED:  # frequent words came early and stay
            for word in new:
                del self.words[word]


#: The tokenizers of this process by the digest of their definition.
_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    key = zlib.crc32(definition.encode())
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def _cut(definition, capacity: int, last_id: int, keep_ids: bool) -> Callable:
    """Encode each text, end it with ``last_id``, and cut it into pieces of ``capacity`` ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = _tokenizer(definition.value), np.array([last_id], "<u4").tobytes()
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, whole.num_rows, 500)):
                texts = batch.column("text").cast(pa.binary()).to_pylist()
                rows, made = [], []
                for row, ids in enumerate(tokenizer.encode(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append(row)
                        made.append((piece, at // 4, len(part) // 4, zlib.crc32(part), *[part] * keep_ids))
                columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *columns], ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids])
    return cut


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, last_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its ids (``ids``, binary) if asked for."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_cut(definition, capacity, last_id, keep_ids), PIECES + ", ids binary" * keep_ids)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(bin, offset) of each length, packed longest first into the fullest bin with room, and the number of bins."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, n = 0, 0  # bit r of rooms: there is a bin with room for exactly r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            at, room, n = n, capacity, n + 1
        bins[i], offsets[i] = at, capacity - room
        if room > length:
            with_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return bins, offsets, n


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound of the bins needed, the best over two families of dual-feasible functions.

    Such a function maps lengths that fit together to values that add up to 1 at most, so the sum of
    all values bounds the number of bins from below.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    n, words = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    small = np.arange(1, capacity // 2 + 1)  # lengths below it count nothing, those above capacity less it a whole bin
    best = int(np.max(-(-((n[-1] - n[capacity - small]) * capacity + words[capacity - small] - words[small - 1]) // capacity), initial=0))
    x = np.arange(capacity + 1)
    for k in range(1, 17):  # rounding to multiples of 1 / k
        value = np.where((k + 1) * x % capacity == 0, x * k, (k + 1) * x // capacity * capacity)
        best = max(best, -(-int((value * counts).sum()) // (k * capacity)))
    return max(best, -(-int(words[-1]) // capacity))


def _pack(capacity: int, exchange: int) -> Callable:
    """Pack the pieces of one partition; ``open`` marks those that may find a better place elsewhere."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if not found:
            return
        pieces = pa.Table.from_batches(found).combine_chunks()
        lengths = pieces.column("length").to_numpy()
        bins, offsets, n = best_fit(lengths, capacity)
        filled = np.bincount(bins, lengths, n)
        spare = filled < capacity if n > least_bins(lengths, capacity) else np.arange(n) == np.argmin(filled)
        first = (exchange << 50) + (TaskContext.get().partitionId() << 25)
        for name, values in (("sequence_id", first + bins), ("offset", offsets), ("open", spare[bins])):
            pieces = pieces.append_column(name, pa.array(values))
        yield from pieces.to_batches()
    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 4096, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Pieces of the same sequence follow one another without gaps from offset 0. Rows that repeat are
    packed each by itself.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    done, left, fewest = [], pieces, np.inf
    for exchange in count():
        parts = -(-left.count() // per_partition) or 1
        packed = stored(left.select(pieces.columns).repartition(parts).mapInArrow(_pack(capacity, exchange), schema + ", sequence_id long, offset long, open boolean"), "packed")
        if packed.where("offset = 0").count() >= fewest:  # every sequence has one piece at 0
            done.append(left.drop("open"))
            break
        if parts == 1:
            done.append(packed.drop("open"))
            break
        done.append(packed.where("NOT open").drop("open"))
        left = packed.where("open")
        fewest = left.where("offset = 0").count()
    return reduce(DataFrame.unionAll, done)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, keep_ids: bool = False) -> DataFrame:
    """Every document's pieces with their place in a sequence.

    A null or empty text is the end id alone; only documents above ``capacity`` ids are cut. Null and
    repeated ids are allowed: each row is packed by itself.
    """
    return pack_pieces(stored(cut_into_pieces(docs, tokenizer_file, capacity, keep_ids=keep_ids), "pieces"), capacity)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_documents(spark, tables_dir), default_tokenizer())
