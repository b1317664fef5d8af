"""Find credentials in texts: fixed patterns, and a model that learns their surroundings.

A linear-chain conditional random field tags the tokens of a word as outside, beginning or inside a secret,
from their shape, the neighbouring tokens and words, and features of the whole text. It learns from what
the patterns find in a sample and adds secrets that no pattern describes. Its best tags come from Viterbi's
algorithm, which is left out only for words whose weights prove that all their tokens are outside.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.llm.common import carried, read_documents, stored

#: Texts to learn from at most, about; passes over them; learning rate and L2 penalty.
MOST_TEXTS, EPOCHS, RATE, L2 = 50_000, 6, 0.3, 1e-4
#: Words of a sample that are learned from, and tokens of such a word at most.
MOST_WORDS, MOST_TOKENS = 20_000, 200
#: Words and tokens whose bounds a worker remembers, and what rounding may change in a sum of weights at most.
REMEMBERED, ROUNDING = 800_000, 1e-6
KINDS = ("assign", "access", "hex", "model")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_WORD = re.compile(r"\S+")
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|.", re.DOTALL)
#: A feature's kind and value.
_KIND = re.compile(r"(file digits|\S+) ?(.*)", re.DOTALL)
_OUT, _BEGIN, _IN = range(3)
_NONE = (0.0, 0.0)
#: A secret can't go on where none has begun.
_ALLOWED = np.array([[0, 0, -np.inf], [0, 0, 0], [0, 0, 0]])


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, secret's start) of what the patterns match, in order. Matches of a kind never overlap."""
    found = []
    lower = text.lower()
    if any(key in lower for key in ("passw", "secret", "token", "api")):
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


def _overlaps(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether (start, end) overlaps any of ``spans``, whose number hardly matters to its time."""
    spans = sorted(spans)
    starts, reach = [s for s, _ in spans], list(accumulate((end for _, end in spans), max))

    def test(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start
    return test


def _covers(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether (start, end) lies wholly inside one of ``spans``."""
    spans = sorted(spans)
    starts, reach = [s for s, _ in spans], list(accumulate((end for _, end in spans), max))

    def test(start: int, end: int) -> bool:
        before = bisect_right(starts, start)
        return before > 0 and reach[before - 1] >= end
    return test


def _shape(token: str) -> str:
    """Letters and digits by their class, runs as one."""
    return re.sub(r"(.)\1+", r"\1", re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", token))))[:8]


def _looks(token: str) -> list[str]:
    """The features of a token by itself."""
    changes = len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", token))
    return [f"shape {_shape(token)}", f"length {min(len(token), 48) // 4}", f"changes {min(changes, 8)}", f"hex {not token.strip('0123456789abcdef')}"]


def _beside(tokens: list[str], i: int) -> list[str]:
    """The features of a token's neighbours in its word."""
    return [f"left {tokens[i - 1].lower() if i else ''}", f"right {tokens[i + 1].lower() if i + 1 < len(tokens) else ''}"]


def _of_text(text: str) -> str:
    """The feature of the whole text."""
    return f"file digits {min(9, 100 * sum(map(text.count, '0123456789')) // max(len(text), 1))}"


@dataclass
class Word:
    """A word: where each token begins and ends, and its features."""

    spans: list[tuple[int, int]]
    features: list[list[str]]


def read_words(text: str, chosen: Collection[int]) -> Iterator[Word]:
    """The words with the chosen numbers, counted from 0."""
    if not chosen:
        return
    words, chosen, last = text.split(), set(chosen), max(chosen)
    for k, match in enumerate(islice(_WORD.finditer(text), last + 1)):
        if k in chosen:
            near = [f"before{i} {w[-12:].lower()}" for i, w in enumerate(reversed(words[max(0, k - 2):k]))] + [f"after {w[:12].lower()}" for w in words[k + 1:k + 2]] + [_of_text(text)]
            spans = [m.span() for m in _TOKEN.finditer(text, *match.span())]
            tokens = [text[a:b] for a, b in spans]
            yield Word(spans, [_looks(token) + _beside(tokens, i) + near for i, token in enumerate(tokens)])


@dataclass
class Model:
    """Weights of features for the three tags, and of one tag after another."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)
    steps: np.ndarray = field(default_factory=lambda: np.zeros((3, 3)))

    def scores(self, features: list[list[str]]) -> np.ndarray:
        none = np.zeros(3)
        return np.array([sum((self.weights.get(f, none) for f in names), none) for names in features])

    def best_tags(self, features: list[list[str]]) -> list[int]:
        """The tags with the highest total score, by Viterbi's algorithm; of equals the first."""
        steps, origins = self.steps + _ALLOWED, []
        scores = self.scores(features)
        best = scores[0] + steps[_OUT]
        for score in scores[1:]:
            ways = best[:, None] + steps
            origins.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        tags = [int(best.argmax())]
        for origin in reversed(origins):
            tags.append(int(origin[tags[-1]]))
        return tags[::-1]

    @cached_property
    def bounds(self) -> Bounds:
        return Bounds(self)

    def tagged(self, text: str) -> Iterator[tuple[Word, list[int]]]:
        """The words that may hold a secret, with their best tags; all other words are outside."""
        for word in read_words(text, self.bounds.doubtful(text)):
            yield word, self.best_tags(word.features)


class Bounds(dict):
    """Upper bounds of what a model's score can gain from tags other than outside, remembered by word.

    A word's row holds the most that one of its tokens gains as beginning and as inside of a secret, and
    what the word adds to that for the next word, the one after that, and the one before it. Where no
    token can gain, no tags score above those that are all outside.
    """

    def __init__(self, model: Model):
        super().__init__()
        self.gains: dict[str, dict[str, tuple[float, float]]] = defaultdict(dict)
        for feature, w in model.weights.items():
            kind, value = _KIND.match(feature).groups()
            self.gains[kind][value] = float(w[_BEGIN] - w[_OUT]), float(w[_IN] - w[_OUT])
        self.left, self.right, self.before0, self.before1, self.after = (self.gains[k] for k in ("left", "right", "before0", "before1", "after"))
        steps = (model.steps - model.steps[_OUT, _OUT]).tolist()
        self.alone = steps[_OUT][_BEGIN]
        self.begin = max(s[_BEGIN] for s in steps) + max(steps[_BEGIN][_OUT], 0.0)
        self.inside = max(steps[_BEGIN][_IN], steps[_IN][_IN]) + max(steps[_IN][_OUT], 0.0)
        self.tokens: dict[str, tuple[float, float]] = {}
        self.table = np.empty((1 << 12, 8))

    def _gain(self, features: list[str]) -> tuple[float, float]:
        found = [self.gains[kind].get(value, _NONE) for kind, value in (_KIND.match(f).groups() for f in features)]
        return sum(g[0] for g in found), sum(g[1] for g in found)

    def _most(self, word: str) -> tuple[float, float]:
        tokens = _TOKEN.findall(word)
        lower = ["", *[t.lower() for t in tokens], ""]
        left, right = self.left, self.right
        begin = inside = -np.inf
        for i, token in enumerate(tokens):
            # Tokens of small letters look the same if they are as long and as hexadecimal.
            look = (len(token), not token.strip("abcdef")) if token.isascii() and token.isalpha() and token.islower() else token
            own = self.tokens.get(look)
            if own is None:
                own = self.tokens[look] = self._gain(_looks(token))
            before, after = left.get(lower[i], _NONE), right.get(lower[i + 2], _NONE)
            gain = own[0] + before[0] + after[0]
            if gain > begin:
                begin = gain
            if i:  # a secret can't go on at the first token
                gain = own[1] + before[1] + after[1]
                if gain > inside:
                    inside = gain
        return begin + (self.begin if len(tokens) > 1 else self.alone), inside + self.inside

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.empty_like(self.table)])
        end, start = word[-12:].lower(), word[:12].lower()
        self.table[row] = self._most(word) + self.before0.get(end, _NONE) + self.before1.get(end, _NONE) + self.after.get(start, _NONE)
        self[word] = row
        return row

    def doubtful(self, text: str) -> list[int]:
        """The numbers of the words that are not proven to be outside."""
        if len(self) + len(self.tokens) > REMEMBERED:
            self.clear()
            self.tokens.clear()
        words = text.split()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        found = self.table[rows]
        most = found[:, :2] + self._gain([_of_text(text)])
        most[1:] += found[:-1, 2:4]
        most[2:] += found[:-2, 4:6]
        most[:-1] += found[1:, 6:]
        return np.flatnonzero(most.max(axis=1) > -ROUNDING).tolist()


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis=axis))


def fit(words: list[tuple[list[list[str]], list[int]]]) -> Model:
    """Learn from (features, tags) of words by gradient steps on the likelihood, each weight at its own rate."""
    model, squares, step_squares = Model(), defaultdict(lambda: np.full(3, 1e-6)), np.full((3, 3), 1e-6)
    order = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for w in order.permutation(len(words)):
            features, tags = words[w]
            steps, scores, n = model.steps + _ALLOWED, model.scores(features), len(tags)
            ahead, back = np.empty((n, 3)), np.zeros((n, 3))
            ahead[0] = steps[_OUT] + scores[0]
            for i in range(1, n):
                ahead[i] = _sum_exp(ahead[i - 1][:, None] + steps, 0) + scores[i]
            for i in range(n - 2, -1, -1):
                back[i] = _sum_exp(steps + scores[i + 1] + back[i + 1], 1)
            total = _sum_exp(ahead[-1], 0)
            slopes = np.exp(ahead + back - total)
            slopes[np.arange(n), tags] -= 1
            step_slope = np.zeros((3, 3))
            step_slope[_OUT] += slopes[0]
            for i in range(1, n):
                step_slope += np.exp(ahead[i - 1][:, None] + steps + scores[i] + back[i] - total)
                step_slope[tags[i - 1], tags[i]] -= 1
            step_squares += step_slope**2
            model.steps -= RATE * step_slope / np.sqrt(step_squares)
            for names, slope in zip(features, slopes):
                for f in names:
                    old = model.weights.get(f, 0.0)
                    g = slope + L2 * old
                    squares[f] += g * g
                    model.weights[f] = old - RATE * g / np.sqrt(squares[f])
    return model


def _known_tags(word: Word, is_known: Callable[[int, int], bool]) -> list[int]:
    inside = [is_known(a, b) for a, b in word.spans]
    return [_OUT if not now else _IN if i and inside[i - 1] else _BEGIN for i, now in enumerate(inside)]


def _first_words(text: str, secrets: list[tuple[int, int]]) -> Iterator[Word]:
    """The words that hold the secrets, and one other, chosen by hash."""
    chosen = {len(text[:start + 1].split()) - 1 for start, _ in secrets}
    if n := len(text.split()):
        chosen.add(zlib.crc32(text.encode("utf-8", "replace")) % n)
    return read_words(text, chosen)


def _examples(shared: Broadcast | None) -> Callable:
    """Features of words, and their tags after the patterns: first words, or all that a model tags otherwise."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, tags = [], []
            for text in batch.column("text").to_pylist():
                secrets = [(secret, end) for _, _, end, secret in pattern_spans(text or "")]
                is_known = _overlaps(secrets)
                found = shared.value.tagged(text or "") if shared else ((word, None) for word in _first_words(text or "", secrets))
                for word, guess in found:
                    known = _known_tags(word, is_known)
                    if len(known) <= MOST_TOKENS and known != guess:
                        features.append(word.features)
                        tags.append(known)
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.list_(pa.list_(pa.string()))), pa.array(tags, pa.list_(pa.int32()))], ["features", "tags"])
    return find


def learn(docs: DataFrame, most_texts: int = MOST_TEXTS) -> Model:
    """A model from a sample of about ``most_texts`` texts, chosen by hash.

    It learns from the words with secrets and one other word of each text. Then it tags every word of the
    sample, and learns anew with those it got wrong, as long as they become fewer. Each time adds
    ``MOST_WORDS`` at most, half of them with secrets.
    """
    share = min(1.0, most_texts / max(docs.count(), 1))
    sample = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(10**12)) < int(share * 10**12))
    examples, shared, best, wrong = [], None, None, np.inf
    while True:
        words = stored(sample.mapInArrow(_examples(shared), "features array<array<string>>, tags array<int>").distinct(), "secret-words")
        n = words.count()
        if shared:
            if n >= wrong:
                return best
            best, wrong = shared.value, n
            if not n:
                return best
        for has_secret in (F.array_max("tags") > _OUT, F.array_max("tags") == _OUT):
            rows = words.where(has_secret).orderBy(F.xxhash64("features"), "tags").limit(MOST_WORDS // 2).collect()
            examples += [(r["features"], r["tags"]) for r in rows]
        shared = docs.sparkSession.sparkContext.broadcast(fit(examples))


def find_spans(text: str, model: Model) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in order; those of the model only if they reach beyond what a pattern matches."""
    found = [s[:3] for s in pattern_spans(text)]
    added = []
    for word, tags in model.tagged(text):
        for i, (start, end) in enumerate(word.spans):
            if tags[i] == _BEGIN:
                added.append((start, 3, end))
            elif tags[i] == _IN:
                added[-1] = (added[-1][0], 3, end)
    is_found = _covers([(start, end) for start, _, end in found])
    return sorted(found + [a for a in added if not is_found(a[0], a[2])])


def scan(docs: DataFrame, model: Model) -> DataFrame:
    """(doc, secrets): each row as a struct, and its secrets as (kind, start, end) in order.

    Offsets count code points and ends are exclusive. A null text has none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_spans(text or "", shared.value)] for text in texts], dtype=object)

    return carried(docs, F.pandas_udf(spans, "array<struct<kind:string,start:long,end:long>>")(docs["text"]).alias("secrets"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read_documents(spark, tables_dir)
    found = scan(docs, learn(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc.doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != KINDS[3])), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
