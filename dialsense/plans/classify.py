"""Verdict plans: from contacts to a person / org / other class and a company status per number.

The flagship, ``classify_numbers``, is one declarative plan over all numbers:

    current contacts -> name variants -> normalised text -> token tags -> vote per name
    -> class weights per number -> winning class -> status

Shuffles: one window keyed by (number, owner), one aggregation keyed by (number, hash)
with map-side combining, and one final aggregation by number, again pre-aggregated.
Tagging rides on the variant aggregation's partitioning, with the lexicon broadcast
after a size check.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialsense.functions.tags import CLASS_IDS, CLASS_NAMES, LABELS, ORG, OTHER, PERSON, company_status, \
    vote_tags, winning_label
from dialsense.functions.text import normalize_name, normalize_text
from dialsense.operators.contacts import current_contacts, name_variants
from dialsense.operators.language import Detector, detect_texts
from dialsense.operators.tagging import DEFAULT_MODEL, Tagger, label_texts, route_models, routed_inference, vote_rows
from dialsense.session import saved

MIN_COMPANY_WEIGHT = 5
VERDICT_COLUMNS = ["number", "n_variants", "label", "weight", "status"]

#: Takes distinct normalised texts (column ``text``) and returns (text, tags).
Tagging = Callable[[DataFrame], DataFrame]


def model_tagging(loader: Callable[[str], Tagger], key: str, model: str = DEFAULT_MODEL,
                  routes: DataFrame | None = None, detector: Detector | None = None) -> Tagging:
    """Tagging by loaded models (see ``routed_inference`` for ``loader`` and ``key``).

    All texts go to ``model``, or, with ``routes`` and a language ``detector``, each to the model
    of its detected language.
    """
    def tag(texts: DataFrame) -> DataFrame:
        routed = texts.withColumn("model", F.lit(model))
        if routes is not None and detector is not None:
            texts = saved(texts, "distinct-texts")
            langs = detect_texts(texts.where(F.col("text") != ""), detector)
            routed = route_models(texts.join(langs, "text", "left").withColumnRenamed("detected", "lang"), routes)
        found = routed_inference(routed.withColumn("id", F.col("text")), loader, key)
        return found.select(F.col("id").alias("text"), "tags")
    return tag


def _labels(texts: DataFrame, tagging: Tagging) -> DataFrame:
    """(text, label) of the distinct texts, tagged by ``tagging``."""
    return tagging(texts.select("text").distinct()).select("text", vote_tags(F.col("tags")).alias("label"))


def variant_texts(variants: DataFrame) -> DataFrame:
    """(number, name_hash, count, text): each variant's normalised name."""
    return variants.select("number", "name_hash", "count",
                           normalize_name("first_name", "last_name").alias("text"))


def label_variants(variants: DataFrame, lexicon: DataFrame | None, model: str = DEFAULT_MODEL,
                   tagging: Tagging | None = None) -> DataFrame:
    """(number, name_hash, count, label) by ``tagging``, or else by the lexicon of one model."""
    texts = variant_texts(variants)
    if tagging is None:
        return vote_rows(texts, ["number", "name_hash"], lexicon, model)
    return texts.join(_labels(texts, tagging), "text").select("number", "name_hash", "count", "label")


def class_weights(labelled: DataFrame) -> DataFrame:
    """(number, label, weight): summed variant counts per class that occurs."""
    return labelled.groupBy("number", "label").agg(F.sum("count").alias("weight"))


def _weight(label: str) -> Column:
    return F.sum(F.when(F.col("label") == label, F.col("count")).otherwise(F.lit(0))).alias(f"w_{label}")


def _verdicts_and_ties(labelled: DataFrame, min_weight: int) -> DataFrame:
    """The verdict columns and ``tied_with``, the other classes that share the greatest weight."""
    per_number = labelled.groupBy("number").agg(
        F.count(F.lit(1)).alias("n_variants"), *[_weight(label) for label in LABELS])
    label = winning_label(F.col(f"w_{PERSON}"), F.col(f"w_{ORG}"), F.col(f"w_{OTHER}"))
    weight = F.greatest(F.col(f"w_{PERSON}"), F.col(f"w_{ORG}"), F.col(f"w_{OTHER}"))
    top = F.array(*[F.when(F.col(f"w_{name}") == weight, F.lit(name)) for name in sorted(LABELS)])
    return per_number.select("number", "n_variants", label.alias("label"), weight.alias("weight"),
                             company_status(label, weight, min_weight).alias("status"),
                             F.filter(top, lambda name: name != label).alias("tied_with"))


def verdicts(labelled: DataFrame, min_weight: int = MIN_COMPANY_WEIGHT) -> DataFrame:
    """One verdict per number from labelled variants, in a single pre-aggregated pass."""
    return _verdicts_and_ties(labelled, min_weight).select(*VERDICT_COLUMNS)


def winning_class(weights: DataFrame) -> DataFrame:
    """(number, label, weight, total) from class weights; ties go org, other, person."""
    def w(label):
        return F.sum(F.when(F.col("label") == label, F.col("weight")).otherwise(0))
    per = weights.groupBy("number").agg(w(PERSON).alias("p"), w(ORG).alias("o"), w(OTHER).alias("x"),
                                        F.sum("weight").alias("total"))
    label = winning_label(F.col("p"), F.col("o"), F.col("x"))
    return per.select("number", label.alias("label"), F.greatest("p", "o", "x").alias("weight"), "total")


def classify_numbers(contacts: DataFrame, lexicon: DataFrame | None, model: str = DEFAULT_MODEL,
                     min_weight: int = MIN_COMPANY_WEIGHT, tagging: Tagging | None = None) -> DataFrame:
    """Flagship: (number, n_variants, label, weight, status) for every number with a variant.

    Names are tagged by the lexicon, or by ``tagging`` if given (``model_tagging`` makes one).
    """
    variants = name_variants(current_contacts(contacts))
    return verdicts(label_variants(variants, lexicon, model, tagging), min_weight)


def classify_numbers_routed(contacts: DataFrame, lexicon: DataFrame, routes: DataFrame, detector: Detector,
                            min_weight: int = MIN_COMPANY_WEIGHT) -> DataFrame:
    """Flagship with language detection: each name is tagged by its detected language's route."""
    return verdicts(label_routed(variant_texts(name_variants(current_contacts(contacts))), lexicon, routes, detector), min_weight)


def label_routed(texts: DataFrame, lexicon: DataFrame, routes: DataFrame, detector: Detector) -> DataFrame:
    """(number, name_hash, count, label) of ``variant_texts``, each tagged by its detected language's route."""
    langs = detect_texts(texts.where(F.col("text") != ""), detector)
    routed = route_models(texts.join(langs, "text", "left").withColumnRenamed("detected", "lang"), routes)
    return vote_rows(routed.drop("lang"), ["number", "name_hash"], lexicon, None, model_col="model")


def classify_texts(rows: DataFrame, lexicon: DataFrame | None, model: str = DEFAULT_MODEL,
                   id_col: str = "id", text_col: str = "text", tagging: Tagging | None = None) -> DataFrame:
    """(id, label) for free texts, by the lexicon or by ``tagging``, which tags each distinct normalised text once."""
    normed = rows.select(F.col(id_col).alias("id"), normalize_text(F.col(text_col)).alias("text"))
    if tagging is None:
        return label_texts(normed, lexicon, model)
    return normed.join(_labels(normed, tagging), "text").select("id", "label")


def attach_labels(variants: DataFrame, lexicon: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Each variant's count, text and label, found where the variants lie, so they are computed and shuffled once."""
    labelled = vote_rows(variant_texts(variants), ["number", "name_hash", "text"], lexicon, model)
    return labelled.select("number", "name_hash", "count", "text", "label")


def display_names(verdict: DataFrame) -> DataFrame:
    """Class id and display name of each number's winning class."""
    ids = F.create_map(*[x for k, v in CLASS_IDS.items() for x in (F.lit(k), F.lit(v))])
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    class_id = F.try_element_at(ids, F.col("label"))
    return verdict.select("number", "label", class_id.cast("int").alias("class_id"),
                          F.try_element_at(names, class_id).alias("class_name"))


def tie_report(labelled: DataFrame, min_weight: int = MIN_COMPANY_WEIGHT) -> DataFrame:
    """Numbers where two or more classes share the greatest weight."""
    found = _verdicts_and_ties(labelled, min_weight).where(F.size("tied_with") > 0)
    return found.select("number", "label", "tied_with", "weight", "status")


def class_report(labelled: DataFrame, min_weight: int = MIN_COMPANY_WEIGHT) -> DataFrame:
    """Per class: numbers won, companies among them, and wins decided by the tie order."""
    per = (_verdicts_and_ties(labelled, min_weight).groupBy("label")
           .agg(F.count(F.lit(1)).alias("n_numbers"), F.sum("status").alias("n_companies"),
                F.count_if(F.size("tied_with") > 0).alias("n_ties")))
    spark = labelled.sparkSession
    classes = spark.createDataFrame([(lab,) for lab in LABELS], "label string")
    return classes.join(per, "label", "left").select(
        "label", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_numbers", "n_companies", "n_ties")])
