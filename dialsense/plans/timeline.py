"""When each number became a company, or stopped being one, by the names saved up to each month.

No month is judged anew. An entry counts from the month it was saved until its owner's next month with entries, so
each one adds its weight to a class once and takes it away once. Running sums over a number's changes then
give its class weights month by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialsense.functions.tags import LABELS, ORG, OTHER, PERSON, company_status, winning_label
from dialsense.functions.text import normalize_name
from dialsense.functions.times import utc_time
from dialsense.operators.contacts import is_anonymous
from dialsense.operators.tagging import DEFAULT_MODEL, vote_rows
from dialsense.plans.classify import MIN_COMPANY_WEIGHT

VARIANT = ["number", "name_hash"]


def _month(at: Column) -> Column:
    """Months since year 0, in UTC."""
    return (F.year(utc_time(at)) * 12 + F.month(utc_time(at)) - 1).cast("int")


def entry_spans(contacts: DataFrame) -> DataFrame:
    """(number, name_hash, first_name, last_name, since, until, n): the months in which entries are current.

    ``since`` is null for entries without a time, which come before all months; ``until`` is null for those that stay
    current. Anonymous entries do; an owner's entry is current while none of the same owner is newer.
    """
    rows = contacts.withColumn("since", _month(F.col("created_at")))
    by_month = Window.partitionBy("number", "profile_id").orderBy("since")
    owned = (rows.where(~is_anonymous() & F.col("created_at").isNotNull())
             .withColumn("newest", F.max("created_at").over(by_month.rangeBetween(0, 0)))
             .withColumn("until", F.min("since").over(by_month.rangeBetween(1, Window.unboundedFollowing)))
             .where(F.col("created_at") == F.col("newest")))
    columns = [*VARIANT, "first_name", "last_name", "since", "until"]
    both = rows.where(is_anonymous()).withColumn("until", F.lit(None).cast("int")).select(*columns).unionAll(owned.select(*columns))
    return both.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def _changes(spans: DataFrame) -> DataFrame:
    """(number, month, label, n): entries that each class gains or loses, the month being null before all months.

    In each month a variant's entries count for the label of its smallest current spelling. Most variants have one
    spelling, whose spans stay as they are. Those of the others are cut into months, from the variant's first change to
    its last. All of this happens where a variant's spans lie, so months are never shuffled.
    """
    variant = Window.partitionBy(*VARIANT)
    ranked = spans.select(*VARIANT, "since", "until", "n", F.array_position(F.array(*map(F.lit, LABELS)), F.col("label")).alias("label"),
                          F.dense_rank().over(variant.orderBy("first_name", "last_name")).alias("rank"))
    # Without any time there is one step only, the one before all months.
    first = F.coalesce(F.min("since").over(variant), F.lit(0)).alias("first")
    last = F.coalesce(F.max(F.greatest("since", "until")).over(variant), F.lit(-1)).alias("last")
    ranked = ranked.select("*", F.max("rank").over(variant).alias("spellings"), first, last)
    months = F.transform(F.sequence(F.coalesce("since", F.col("first") - 1), F.coalesce(F.col("until") - 1, F.col("last"))), lambda at: F.struct(
        F.when(at >= F.col("first"), at).alias("since"), F.when(at < F.col("last"), at + 1).alias("until")))
    parts = F.explode(F.when(F.col("spellings") == 1, F.array(F.struct("since", "until"))).otherwise(months)).alias("part")
    least = F.min(F.col("rank") * (len(LABELS) + 1) + F.col("label")) % (len(LABELS) + 1)
    current = ranked.select(*VARIANT, "rank", "label", "n", parts).select(*VARIANT, "rank", "label", "n", "part.*")
    current = current.groupBy(*VARIANT, "since", "until").agg(F.sum("n").alias("n"), least.alias("label"))
    gained, lost = F.struct(F.col("since").alias("month"), F.col("n")), F.struct(F.col("until").alias("month"), (-F.col("n")).alias("n"))
    change = F.explode(F.when(F.col("until").isNull(), F.array(gained)).otherwise(F.array(gained, lost))).alias("c")
    changes = current.select(*VARIANT, "label", change).groupBy(*VARIANT, "label", "c.month").agg(F.sum("c.n").alias("n"))
    return changes.where("n <> 0").select("number", "month", F.element_at(F.array(*map(F.lit, LABELS)), F.col("label").cast("int")).alias("label"), "n")


def status_timeline(contacts: DataFrame, lexicon: DataFrame, model: str = DEFAULT_MODEL, min_weight: int = MIN_COMPANY_WEIGHT) -> DataFrame:
    """(number, month, status, label, weight) for every change of a number's company status.

    A number is first judged by its entries without a time, where ``month`` is null, and then at the end of each UTC
    month by those and all entries saved so far. Before that its status is 0.
    """
    # Name hashes only tell a number's variants apart. They are shuffled with every entry and span, so 16 bytes stand for each.
    contacts = contacts.withColumn("name_hash", F.unhex(F.md5("name_hash")))
    spans = entry_spans(contacts).withColumn("text", normalize_name("first_name", "last_name"))
    labelled = vote_rows(spans, [*VARIANT, "first_name", "last_name", "since", "until"], lexicon, model)
    steps = _changes(labelled).groupBy("number", "month").agg(*[F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0)).alias(label) for label in LABELS])
    in_order = Window.partitionBy("number").orderBy(F.asc_nulls_first("month"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    weights = [F.sum(label).over(so_far).alias(label) for label in (PERSON, ORG, OTHER)]
    judged = steps.select("number", "month", *weights).select(
        "number", "month", winning_label(F.col(PERSON), F.col(ORG), F.col(OTHER)).alias("label"), F.greatest(PERSON, ORG, OTHER).alias("weight"))
    judged = judged.withColumn("status", company_status(F.col("label"), F.col("weight"), min_weight))
    changed = judged.withColumn("before", F.lag("status", 1, 0).over(in_order)).where("status <> before")
    first_day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return changed.select("number", first_day.alias("month"), "status", "label", "weight")
