"""Texts are not copied into their token rows, which would grow with the square of a text's length."""

import re

from dialsense.operators.tagging import DEFAULT_MODEL, tag_texts
from dialsense.plans.classify import classify_texts
from dialsense.schemas import TAG_LEXICON


def lexicon_of(spark):
    return spark.createDataFrame([(DEFAULT_MODEL, "Acme", "B-ORG"), (DEFAULT_MODEL, "Anna", "B-PER")], TAG_LEXICON)


def keys_of_tokens(df):
    """Grouping keys of the aggregations over token rows."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return re.findall(r"Aggregate \[(.*?)\], ", plan.split("Generate posexplode")[0])


def test_tagged_texts_are_grouped_by_a_short_key(spark):
    texts = spark.createDataFrame([("Acme b Anna",), ("Acme b Anna",), ("",)], "text string")
    tagged = tag_texts(texts, lexicon_of(spark))
    keys = keys_of_tokens(tagged)
    assert keys and not any("text#" in key for key in keys)
    assert sorted(map(tuple, tagged.collect())) == [("", [], []), ("Acme b Anna", ["Acme", "b", "Anna"], ["B-ORG", "O", "B-PER"])]


def test_labelled_texts_are_grouped_by_a_short_key_and_keep_repeats(spark):
    rows = spark.createDataFrame([(1, "acme"), (1, "acme"), (1, "anna"), (2, ""), (None, "x acme x")], "id long, text string")
    labelled = classify_texts(rows, lexicon_of(spark))
    keys = keys_of_tokens(labelled)
    assert keys and not any("text#" in key for key in keys)
    assert sorted(map(str, map(tuple, labelled.collect()))) == sorted(map(str, [(1, "org"), (1, "org"), (1, "person"), (2, "person"), (None, "other")]))
