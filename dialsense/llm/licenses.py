"""Find licence notices: ordered signature rules, tried only where a word of theirs occurs.

The text becomes lower-case words of letters and digits. A rule (``license_rules.txt``) is a regular expression
that starts with a plain word; only where that word stands are the rules that start with it tried, on the few
words that follow. So the cost grows with the number of such words, not with rules times text. At one word the
first rule listed counts. Where one notice lies inside another, the surer kind stays, or else the longer one.
"""

from __future__ import annotations

import json
import re
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.llm.common import carried, read_documents

#: How sure a notice of each kind is, surest first.
CERTAINTY = {"tag": 1.0, "text": 0.95, "name": 0.8, "hint": 0.5}
#: Phrases that are reported at every place, whatever other notices cover them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Words that a rule may span.
REACH = 50
#: Everything but letters, digits and characters beyond ASCII.
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RULES_TYPE = "map<string,array<struct<label:string,certainty:double,pattern:string>>>"


class Rule(NamedTuple):
    """``pattern`` is matched against lower-case words joined by single blanks; it starts with a plain word."""

    kind: str
    label: str
    pattern: str


def read_rules(text: str) -> tuple[Rule, ...]:
    """Rules from lines of kind, label and pattern; empty lines and those starting with # are skipped."""
    return tuple(Rule(*line.split(" ", 2)) for line in text.splitlines() if line and not line.startswith("#"))


RULES = read_rules(resources.files(__package__).joinpath("license_rules.txt").read_text())


def _first_word(pattern: str) -> str:
    return re.match(r"[a-z0-9]+(?=$| |\( )", pattern).group()


def _rule_map(rules: tuple[Rule, ...]) -> Column:
    """First word to the rules that start with it, in their order, as one constant."""
    by_word: dict[str, list[dict]] = {}
    for r in rules:
        by_word.setdefault(_first_word(r.pattern), []).append({"label": r.label, "certainty": CERTAINTY[r.kind], "pattern": f"^(?:{r.pattern})(?![^ ])"})
    return F.from_json(F.lit(json.dumps(by_word)), _RULES_TYPE)


def _outdone(notice: Column, other: Column) -> Column:
    """True if one of the two lies inside the other, and the other is surer, or as sure and longer."""
    inside = (other["start"] <= notice["start"]) & (notice["end"] <= other["end"])
    around = (notice["start"] <= other["start"]) & (other["end"] <= notice["end"])
    longer = other["end"] - other["start"] > notice["end"] - notice["start"]
    surer = other["certainty"] > notice["certainty"]
    return (inside | around) & (surer | ((other["certainty"] == notice["certainty"]) & longer))


def scan_licenses(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc, n_words, phrases, notices): each row of ``docs`` as a struct and what its whole text says of licences.

    ``phrases`` has an entry (start, label) for every place of ``PHRASES``, ``notices`` one (start, end, label,
    certainty) for each notice left; both count words from 0, the end being exclusive, and are in order of start.
    A null text has no words. Repeated rows each keep their own result.
    """
    firsts = sorted({_first_word(r.pattern) for r in rules} | {p.split(" ")[0] for p in PHRASES})
    spaced = F.btrim(F.regexp_replace(F.coalesce(docs["text"], F.lit("")), _GAPS, " "))
    split = carried(docs, F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " ")).alias("words"))
    # Each step is a column of its own: Spark computes a nested array expression anew for every element.
    counted = split.select("doc", "words", F.size("words").cast("long").alias("n_words"),
                           F.filter(F.transform("words", lambda w, i: F.when(F.lower(w).isin(firsts), i)), lambda i: i.isNotNull()).alias("at"))
    near = F.transform("at", lambda i: F.struct(i.alias("start"), F.lower(F.array_join(F.slice("words", i + 1, REACH), " ")).alias("words")))
    placed = counted.select("doc", F.size("words").cast("long").alias("n_words"), near.alias("near"))

    said = F.transform("near", lambda p: F.struct(p["start"].alias("start"), F.regexp_extract(p["words"], f"^({'|'.join(PHRASES)})(?![^ ])", 1).alias("phrase")))
    labels = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    phrases = F.transform(F.filter(said, lambda p: p["phrase"] != ""), lambda p: F.struct(p["start"].alias("start"), F.element_at(labels, p["phrase"]).alias("label")))

    def fitting(p: Column) -> Column:
        of_word = F.try_element_at(_rule_map(rules), F.substring_index(p["words"], " ", 1))
        fits = F.filter(F.coalesce(of_word, F.array()), lambda r: F.rlike(p["words"], r["pattern"]))
        return F.struct(p["start"].alias("start"), p["words"].alias("words"), F.get(fits, F.lit(0)).alias("rule"))

    def notice(m: Column) -> Column:
        said_words = F.regexp_substr(m["words"], m["rule"]["pattern"])
        return F.struct(m["start"].alias("start"), (m["start"] + F.size(F.split(said_words, " "))).alias("end"),
                        m["rule"]["label"].alias("label"), m["rule"]["certainty"].alias("certainty"))

    matched = placed.select("doc", "n_words", phrases.alias("phrases"), F.filter(F.transform("near", fitting), lambda m: m["rule"].isNotNull()).alias("fits"))
    found = matched.select("doc", "n_words", "phrases", F.transform("fits", notice).alias("found"))
    # Notices start at different words, so one that holds another is among the REACH before or after it.
    alone = F.filter("found", lambda m, i: ~F.exists(F.slice("found", F.greatest(i - REACH + 1, F.lit(1)), 2 * REACH), lambda other: _outdone(m, other)))
    return found.select("doc", "n_words", "phrases", F.when(F.size("found") < 2, F.col("found")).otherwise(alone).alias("notices"))


def report_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases, labels and the surest notice's certainty for every document."""
    found = scan_licenses(read_documents(spark, tables_dir))
    sure = F.aggregate("notices", F.when(F.size("phrases") > 0, CERTAINTY["hint"]).otherwise(0.0), lambda most, m: F.greatest(most, m["certainty"]))
    base = F.array_distinct("phrases.label")
    return found.select(
        "doc.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"), F.array_max("phrases.start").cast("long").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("phrases.label", "notices.label")), ",").alias("labels"), sure.alias("score"))
