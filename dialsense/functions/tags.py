"""Tag-sequence expressions: the three-way vote and the BIO / IOBES span logic.

All of them work on ``array<string>`` columns with higher-order functions, so a sentence
or a name is handled inside one row without exploding it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERSON, ORG, OTHER = "person", "org", "other"
LABELS = (PERSON, ORG, OTHER)

# Display names of the three classes, by class id 0, 1, 2 (person, org, other).
CLASS_IDS = {PERSON: 0, ORG: 1, OTHER: 2}
CLASS_NAMES = {0: "Физическое Лицо", 1: "Юридическое Лицо", 2: "Остальные"}


def is_person_tag(tag: Column) -> Column:
    """A tag votes person when it contains 'PER' (so 'B-PERCENT' does too)."""
    return tag.contains("PER")


def is_org_tag(tag: Column) -> Column:
    return ~tag.contains("PER") & tag.contains("ORG")


def vote_label(n_person: Column, n_org: Column, n_other: Column) -> Column:
    """Plurality of one name's token votes; ties go person, then org, then other."""
    return (F.when((n_person >= n_org) & (n_person >= n_other), F.lit(PERSON))
            .when(n_org >= n_other, F.lit(ORG))
            .otherwise(F.lit(OTHER)))


def vote_tags(tags: Column) -> Column:
    """Label of a tag array; an empty array votes person."""
    n_person = F.size(F.filter(tags, is_person_tag))
    n_org = F.size(F.filter(tags, is_org_tag))
    n_other = F.size(tags) - n_person - n_org
    return vote_label(n_person, n_org, n_other)


def winning_label(w_person: Column, w_org: Column, w_other: Column) -> Column:
    """Class of greatest weight across a number's names; ties go org, then other, then person."""
    top = F.greatest(w_person, w_org, w_other)
    return (F.when(w_org == top, F.lit(ORG))
            .when(w_other == top, F.lit(OTHER))
            .otherwise(F.lit(PERSON)))


def company_status(label: Column, weight: Column, min_weight: int = 5) -> Column:
    """1 when org wins with at least ``min_weight`` contact rows, else 0."""
    return ((label == ORG) & (weight >= min_weight)).cast("int")


# ---------------------------------------------------------------- BIO spans
#
# Per-position logic needs neighbouring positions. A lambda that captured a whole array
# would re-evaluate it once per element, so neighbours are brought in as shifted copies
# of the array and zipped with it; every lambda below reads only its own element.

def _type_of(t: Column) -> Column:
    return F.when(t.startswith("B-") | t.startswith("I-"), F.substring(t, 3, 1 << 30))


def _shift_right(arr: Column, fill: Column) -> Column:
    """[fill, a0, a1, ..., a(n-2)]: the element before each position."""
    return F.when(F.size(arr) > 0, F.concat(F.array(fill), F.slice(arr, 1, F.size(arr) - 1))).otherwise(arr)


def _shift_left(arr: Column, fill: Column) -> Column:
    """[a1, ..., a(n-1), fill]: the element after each position."""
    return F.when(F.size(arr) > 0, F.concat(F.slice(arr, 2, F.size(arr)), F.array(fill))).otherwise(arr)


def tag_structure(tags: Column) -> Column:
    """Per position: struct(i, tag, type, cont, next_cont).

    ``type`` is X for B-X / I-X, else NULL; ``cont`` is true when an I-X tag continues an
    entity of type X from the position before; ``next_cont`` is the next position's cont.
    """
    types = F.transform(tags, _type_of)
    prev_types = _shift_right(types, F.lit(None).cast("string"))
    cont = F.transform(F.arrays_zip(tags.alias("t"), prev_types.alias("p")),
                       lambda z: F.coalesce(z["t"].startswith("I-") & (z["p"] == _type_of(z["t"])), F.lit(False)))
    next_cont = _shift_left(cont, F.lit(False))
    index = F.when(F.size(tags) > 0, F.sequence(F.lit(0), F.size(tags) - 1)).otherwise(F.array().cast("array<int>"))
    zipped = F.arrays_zip(index.alias("i"), tags.alias("tag"), types.alias("type"), cont.alias("cont"),
                          next_cont.alias("next_cont"))
    return zipped


def spans(tags: Column) -> Column:
    """Entity spans of a BIO sequence as array<struct<start:int, end:int, type:string>>.

    A span starts at B-X, or at I-X that does not continue an entity of type X, and runs
    over the following I-X tags that continue it; ``end`` is exclusive. Spans do not
    overlap, so the k-th start pairs with the k-th last position.
    """
    z = tag_structure(tags)
    opens = F.filter(z, lambda e: e["type"].isNotNull() & ~e["cont"])
    closes = F.filter(z, lambda e: e["type"].isNotNull() & ~e["next_cont"])
    pairs = F.arrays_zip(F.transform(opens, lambda e: e["i"]).alias("start"),
                         F.transform(closes, lambda e: e["i"] + 1).alias("end"),
                         F.transform(opens, lambda e: e["type"]).alias("type"))
    return F.transform(pairs, lambda p: F.struct(p["start"].cast("int").alias("start"),
                                                 p["end"].cast("int").alias("end"), p["type"].alias("type")))


def to_iobes(tags: Column) -> Column:
    """BIO to IOBES: single-token entities become S-X, multi-token ones B-X ... I-X ... E-X."""
    def convert(e):
        here, nxt = e["cont"], e["next_cont"]
        prefix = (F.when(~here & ~nxt, F.lit("S-"))
                  .when(~here & nxt, F.lit("B-"))
                  .when(here & nxt, F.lit("I-"))
                  .otherwise(F.lit("E-")))
        return F.when(e["type"].isNull(), e["tag"]).otherwise(F.concat(prefix, e["type"]))

    return F.transform(tag_structure(tags), convert)


def broken_starts(tags: Column) -> Column:
    """Positions of I-X tags that open an entity instead of continuing one."""
    broken = F.filter(tag_structure(tags), lambda e: e["tag"].startswith("I-") & ~e["cont"])
    return F.transform(broken, lambda e: e["i"].cast("int"))


def tag_type(tag: Column) -> Column:
    """Entity type of a tag without its prefix ('B-ORG' gives 'ORG'); NULL for 'O'."""
    return F.when(tag.isNull() | (tag == "O"), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(tag, r"^[A-Z]-", ""))
