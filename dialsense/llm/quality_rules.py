"""Keep or reject documents by quality rules, the most profitable rule first.

Rules are SQL expressions over cheap text measures. A sample tells how much each one has to read and what it
rejects; they then run in the order of rejections per value read, and a document that fails one skips the rest.
The order changes the time only, never the verdict. Counted work, unlike seconds, is the same in every run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.llm.common import BLANKS, carried, read_documents, stored, words_of

#: Words in a window that counts as repeated, and rows, about, of the sample that orders the rules.
WINDOW, SAMPLE = 8, 2_000
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``rejects`` is a condition over ``text``, ``words`` (an array) and the columns of ``measures``.

    ``reads`` is its cost: the characters that it goes through in a row, or 1 if it only compares numbers.
    """

    name: str
    rejects: str
    reads: str = "1"


#: Signs of text that isn't prose: shouting, tables and markup, word lists, runs of one word, boilerplate lines.
RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("repeated lines", "n_dup_lines > 0.3 * (length(text) - length(replace(text, '\\n', '')) + 1)", "length(text)"),
    Rule("word length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("shouting", "length(regexp_replace(text, '[^\\\\p{Lu}]+', '')) > 0.5 * word_chars", "length(text)"),
    Rule("few different words", "size(array_distinct(words)) < 0.25 * least(n_words, 500)", "word_chars"),
)


def _paired(hashes: str, apart: int) -> Column:
    """The joint hash of each element and the one ``apart`` places later, where there is one."""
    pairs = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), pairs), F.slice(hashes, F.lit(apart + 1), pairs), lambda a, b: F.xxhash64(a, b))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the words covered by windows found twice or more, from the array ``words``.

    Each step is a column of its own, as Spark computes a nested array expression anew wherever it is used.
    """
    hashed = rows.withColumn("one", F.transform("words", lambda w: F.xxhash64(w)))
    for width, name, made in ((1, "one", "two"), (2, "two", "four"), (4, "four", "eight")):
        hashed = hashed.withColumn(made, _paired(name, width))
    # Few texts repeat a window; the others have null from here on.
    placed = F.transform("eight", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    sorted_ = hashed.withColumn("placed", F.when(F.size(F.array_distinct("eight")) < F.size("eight"), F.sort_array(placed)))
    # In hash order, a window repeats if it equals the one before or after it.
    same = sorted_.withColumn("same", F.zip_with(F.slice("placed", F.lit(1), F.size("placed") - 1), F.slice("placed", F.lit(2), F.size("placed") - 1),
                                                 lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))))
    places = same.withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.filter("same", lambda p: p.isNotNull())))))
    # Each window adds the words up to the next one's start, and the last all its words.
    gaps = F.zip_with(F.slice("places", F.lit(1), F.size("places") - 1), F.slice("places", F.lit(2), F.size("places") - 1), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.aggregate(gaps, F.lit(WINDOW), lambda total, gap: total + gap)
    repeats = F.when(F.col("placed").isNull(), 0).otherwise(covered).cast("long")
    return places.select(*rows.columns, repeats.alias("n_repeat_words"))


def measures(docs: DataFrame) -> DataFrame:
    """(doc, text, words, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every row.

    A null text has no words. ``n_dup_lines`` counts lines with a word that equal an earlier one;
    ``n_repeat_words`` the words in 8-word windows found twice or more.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    split = carried(docs, text.alias("text"), words_of(text).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    return with_repeated_words(split.withColumn("lines", lines).select(
        "doc", "text", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")))


def order_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """The rules by rejections per value read over ``measured``, a small sample.

    Each next rule is judged by the rows that those before it let through, as it will see no others. Equal
    rules keep the given order, the cheaper first.
    """
    rejects = F.array(*[F.coalesce(F.expr(r.rejects), F.lit(False)) for r in rules])
    reads = F.array(*[F.sum(F.expr(f"CAST({r.reads} AS LONG)")) for r in rules])
    left = measured.groupBy(rejects.alias("rejects")).agg(F.count(F.lit(1)).alias("n"), reads.alias("reads")).collect()
    waiting, order = list(range(len(rules))), []
    while waiting:
        cost = {i: sum(rows["reads"][i] for rows in left) for i in waiting}
        gain = {i: sum(rows["n"] for rows in left if rows["rejects"][i]) for i in waiting}
        best = max(waiting, key=lambda i: (gain[i] / max(cost[i], 1), -cost[i]))
        waiting.remove(best)
        order.append(rules[best])
        left = [rows for rows in left if not rows["rejects"][best]]
    return order


def first_failed(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a row, or null; later rules aren't evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.expr(rule.rejects), rule.name).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measures`` of every row, ``base_failed`` and ``kept``.

    Texts of fewer than 20 words, or with over 30% of their words in repeated windows, fail before any rule.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    share = min(1.0, SAMPLE / max(docs.count(), 1))
    # Stored, as Spark would compute the nested measures many times over in a filter.
    sample = stored(measures(docs.sample(share, seed=1)).drop("doc"), "rule-sample")
    order = order_rules(sample.where(~failed), rules)
    kept = F.when(F.col("base_failed"), False).otherwise(first_failed(order).isNull())
    return measures(docs).withColumn("base_failed", failed).withColumn("kept", kept)


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and verdict of every document."""
    return judge(read_documents(spark, tables_dir)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
