"""Reports on verdicts: companies by name, choice of tagger, and agreement with other verdict sources."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialsense.functions.tags import LABELS, ORG, OTHER, PERSON, company_status, vote_tags, winning_label
from dialsense.operators.contacts import current_contacts, name_variants
from dialsense.operators.tagging import Tagger, routed_inference
from dialsense.plans.classify import MIN_COMPANY_WEIGHT, variant_texts
from dialsense.session import saved


def company_directory(labelled: DataFrame, min_weight: int = MIN_COMPANY_WEIGHT) -> DataFrame:
    """The organisation name most people saved each company number under; ties go to the smallest text.

    ``labelled`` has (number, text, label, count). Equal texts of a number are one name.
    """
    is_org = F.col("label") == ORG
    names = labelled.groupBy("number", "label", "text").agg(F.sum("count").alias("weight"))
    weights = [F.sum(F.when(F.col("label") == name, F.col("weight")).otherwise(0)).alias(name) for name in LABELS]
    best = F.min(F.when(is_org, F.struct((-F.col("weight")).alias("order"), F.col("text")))).alias("best")
    numbers = names.groupBy("number").agg(*weights, best, F.count_if(is_org).alias("n_names"))
    status = company_status(winning_label(F.col(PERSON), F.col(ORG), F.col(OTHER)), F.col(ORG), min_weight)
    return numbers.where(status == 1).select(
        "number", F.col("best.text").alias("company_name"), (-F.col("best.order")).alias("name_weight"), "n_names",
        F.col(ORG).alias("org_weight"))


def compare_taggers(contacts: DataFrame, models: dict[str, str], loader: Callable[[str], Tagger], key: str,
                    min_weight: int = MIN_COMPANY_WEIGHT) -> DataFrame:
    """Each number's company status if one model tagged every name, for several models, and whether they agree.

    ``models`` maps result columns to model names; see ``routed_inference`` for ``loader`` and ``key``.
    Every model tags each distinct name once. The names are saved on the way, as both the models and the verdicts read them.
    """
    texts = variant_texts(name_variants(current_contacts(contacts))).select("number", "count", "text")
    texts = saved(texts, "variant-texts")
    asked = texts.select("text").distinct().withColumn("model", F.explode(F.array(*map(F.lit, models.values()))))
    tagged = routed_inference(asked.withColumn("id", F.col("text")), loader, key)
    votes = tagged.select(F.col("id").alias("text"), "model", vote_tags(F.col("tags")).alias("label"))
    labels = votes.groupBy("text").agg(*[F.max(F.when(F.col("model") == model, F.col("label"))).alias(column)
                                         for column, model in models.items()])

    def weight(column: str, label: str):
        return F.sum(F.when(F.col(column) == label, F.col("count")).otherwise(0))

    def status(column: str):
        person, org, other = (weight(column, label) for label in (PERSON, ORG, OTHER))
        return company_status(winning_label(person, org, other), F.greatest(person, org, other), min_weight).alias(column)

    found = texts.join(labels, "text").groupBy("number").agg(*map(status, models))
    first, *others = models
    agree = F.lit(True)
    for column in others:
        agree &= F.col(column) == F.col(first)
    return found.withColumn("agree", agree)


def source_agreement(verdicts: DataFrame, flags: DataFrame, types: tuple[str, ...], most: int = 20) -> DataFrame:
    """How far names and each other verdict source agree, for every least company weight from 1 to ``most``.

    Compared are the numbers that have both. Only the counts by type, weight and source verdict are
    repeated for each threshold, never the numbers.
    """
    weight = F.when(F.col("label") == ORG, F.least("weight", F.lit(most))).otherwise(0).cast("long")
    names = verdicts.select(F.col("number").alias("phone_number"), weight.alias("weight"))
    both = flags.where(F.col("type").isin(*types)).join(names, "phone_number")
    counts = both.groupBy("type", "weight", (F.col("status") == 1).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    none = flags.sparkSession.createDataFrame([(t, 0, False, 0) for t in types], "type string, weight long, source boolean, n long")
    rows = counts.unionByName(none).withColumn("min_weight", F.explode(F.sequence(F.lit(1), F.lit(most))))
    name = F.col("weight") >= F.col("min_weight")

    def n(condition, column: str):
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(column)

    table = rows.groupBy("type", "min_weight").agg(
        F.sum("n").alias("n_numbers"), n(name & F.col("source"), "n_both"), n(name & ~F.col("source"), "n_names_only"),
        n(~name & F.col("source"), "n_source_only"), n(~name & ~F.col("source"), "n_neither"))
    return (table.withColumn("precision", F.try_divide("n_both", F.col("n_both") + F.col("n_names_only")))
            .withColumn("recall", F.try_divide("n_both", F.col("n_both") + F.col("n_source_only"))))
