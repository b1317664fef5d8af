"""Character n-gram language profiles and deterministic detection (naive Bayes).

Words are the runs of non-white-space of the lower-cased text, padded with one space on
each side; n-grams are their substrings of 1 to 3 code points, a lone space excluded.
A text's score for a language is the sum over its n-grams of log P(ngram | language)
with additive smoothing. Scores are summed as scaled integers, so the winner never
depends on partitioning or summation order; ties go to the smaller language code.
Only languages sharing at least one n-gram with the text are candidates, and a text
sharing none gets NULL.

Scoring is one pass: each distinct text (keyed by its md5, so long texts are not copied
into every n-gram row) is exploded into n-grams, joined to a table holding, per n-gram,
the gain of every fitted language, and summed per text into one column per language.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialsense.functions.text import TOKEN_PATTERN
from dialsense.session import saved

MAX_N = 3
SMOOTHING = 0.5
SCALE = 1_000_000
MAX_LANGUAGES = 1000
# The largest n-gram table that is broadcast, in bytes.
BROADCAST_BYTES = 64 << 20


def padded_words(text: Column) -> Column:
    """The lower-cased words, each padded with one space, concatenated: ' w1  w2 '."""
    words = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))


def text_ngrams(text: Column) -> Column:
    """All 1..3-code-point n-grams of the padded words of a text.

    Overlapping substrings come from zero-width look-ahead matches, one per position. In
    the concatenation of padded words, a substring crosses two words exactly when it holds
    two adjacent spaces, so those are dropped along with the lone space.
    """
    padded = padded_words(text)
    per_n = [F.regexp_extract_all(padded, F.lit(rf"(?s)(?=([^\x{{DC00}}-\x{{DFFF}}].{{{n - 1}}}))"), 1) for n in range(1, MAX_N + 1)]
    return F.filter(F.concat(*per_n), lambda g: (g != " ") & ~g.contains("  "))


def clean_lang(lang: Column) -> Column:
    return F.lower(F.trim(lang))


def fit_profiles(samples: DataFrame) -> DataFrame:
    """(lang, ngram, n) over labelled texts; callers choose which rows train."""
    usable = samples.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.col("text") != ""))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)).alias("word")
    # N-grams never cross words, so each distinct word is cut up once.
    words = usable.select(clean_lang(F.col("lang")).alias("lang"), words).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    grams = words.select("lang", F.explode(text_ngrams(F.col("word"))).alias("ngram"), "n")
    return grams.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def _gain(n: Column, smoothing: float) -> Column:
    return F.round((F.log(n + smoothing) - F.lit(math.log(smoothing))) * SCALE).cast("long")


def language_table(profiles: DataFrame, smoothing: float = SMOOTHING) -> list[tuple[str, int]]:
    """Fitted languages in code order with the scaled log-probability of an unseen n-gram.

    Empty if there are more than ``MAX_LANGUAGES``: they are then scored row by row.
    """
    totals = unseen_scores(profiles, smoothing).limit(MAX_LANGUAGES + 1).collect()
    return sorted((r["lang"], r["unseen"]) for r in totals) if len(totals) <= MAX_LANGUAGES else []


def unseen_scores(profiles: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """(lang, unseen): the scaled log-probability of an n-gram that a language's texts never had."""
    vocab = profiles.select("ngram").distinct().count()
    unseen = F.lit(math.log(smoothing)) - F.log(F.sum("n") + F.lit(smoothing * vocab))
    return profiles.groupBy("lang").agg(F.round(unseen * SCALE).cast("long").alias("unseen"))


def _detect_by_rows(grams: DataFrame, profiles: DataFrame, smoothing: float) -> DataFrame:
    """(key, detected) for any number of languages: one row per text and language that share an n-gram."""
    gains = profiles.select("ngram", "lang", _gain(F.col("n"), smoothing).alias("g"))
    sums = grams.groupBy("key", "ngram").count().join(gains, "ngram").groupBy("key", "lang").agg(F.sum(F.col("g") * F.col("count")).alias("s"))
    scored = sums.join(grams.groupBy("key").agg(F.count(F.lit(1)).alias("t")), "key").join(unseen_scores(profiles, smoothing), "lang")
    best = F.min(F.struct((-(F.col("s") + F.col("t") * F.col("unseen"))).alias("neg"), "lang"))
    found = scored.groupBy("key").agg(best.alias("b")).select("key", F.col("b.lang").alias("detected"))
    return grams.select("key").distinct().join(found, "key", "left")


def gain_table(profiles: DataFrame, langs: list[str], smoothing: float = SMOOTHING) -> DataFrame:
    """Per n-gram: ``g``, the array of scaled gains over an unseen n-gram, one per language."""
    wide = profiles.groupBy("ngram").pivot("lang", langs).agg(F.first(_gain(F.col("n"), smoothing)))
    return wide.select("ngram", F.array(*[F.coalesce(F.col(f"`{lang}`"), F.lit(0)) for lang in langs]).alias("g"))


class Detector(NamedTuple):
    """Language profiles prepared for scoring: the n-gram table is computed once, however many texts come."""

    profiles: DataFrame
    smoothing: float
    #: Languages in code order with the score of an unseen n-gram; empty if there are too many for ``gains``.
    languages: list[tuple[str, int]]
    #: The saved table of ``gain_table``, with a broadcast hint if its bytes are few.
    gains: DataFrame | None


def prepare_detector(profiles: DataFrame, smoothing: float = SMOOTHING, broadcast_bytes: int = BROADCAST_BYTES) -> Detector:
    """Save the n-gram table of ``profiles`` and decide by its size how texts will be joined to it."""
    languages = language_table(profiles, smoothing)
    if not languages:
        return Detector(profiles, smoothing, [], None)
    gains = saved(gain_table(profiles, [lang for lang, _ in languages], smoothing), "ngram-gains")
    size = gains.agg(F.sum(F.octet_length("ngram") + F.lit(8 * len(languages)))).first()[0] or 0
    return Detector(profiles, smoothing, languages, F.broadcast(gains) if size <= broadcast_bytes else gains)


def detect_keys(texts: DataFrame, detector: Detector) -> DataFrame:
    """(key, detected) per distinct text, ``key`` being md5 of the text."""
    keyed = texts.select(F.md5(F.col("text")).alias("key"), "text").dropDuplicates(["key"])
    grams = keyed.select("key", F.explode(text_ngrams(F.col("text"))).alias("ngram"))
    if detector.gains is None:
        return _detect_by_rows(grams, detector.profiles, detector.smoothing)
    joined = grams.join(detector.gains, "ngram", "left")
    sums = joined.groupBy("key").agg(
        F.count(F.lit(1)).alias("t"),
        *[F.sum(F.coalesce(F.col("g")[i], F.lit(0))).alias(f"s{i}") for i in range(len(detector.languages))])
    # Every n-gram that a language has gains something, so a sum of 0 means that none is shared.
    candidates = [F.when(F.col(f"s{i}") > 0,
                         F.struct((-(F.col(f"s{i}") + F.col("t") * F.lit(unseen))).alias("neg"), F.lit(lang).alias("lang")))
                  for i, (lang, unseen) in enumerate(detector.languages)]
    best = F.array_min(F.filter(F.array(*candidates), lambda c: c.isNotNull()))
    return sums.select("key", best["lang"].alias("detected"))


def detect_texts(texts: DataFrame, detector: Detector) -> DataFrame:
    """Distinct texts with their detected language (NULL without evidence)."""
    distinct = texts.select("text").distinct().withColumn("key", F.md5(F.col("text")))
    return distinct.join(detect_keys(distinct, detector), "key", "left").select("text", "detected")


def detect_language(rows: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """Add ``detected`` to every row; equal texts get equal answers."""
    usable = F.col(text_col).isNotNull() & (F.col(text_col) != "")
    keyed = rows.withColumn("_key", F.when(usable, F.md5(F.col(text_col))))
    found = detect_keys(keyed.where(usable).select(F.col(text_col).alias("text")), detector)
    return keyed.join(found.withColumnRenamed("key", "_key"), "_key", "left").drop("_key")


def is_held_out(sample_id: Column) -> Column:
    """Every fifth sample (sample_id % 5 == 0) is kept out of training."""
    return F.pmod(sample_id, F.lit(5)) == 0
