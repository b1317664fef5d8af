"""Verdicts by models that workers load: equal to the lexicon's own verdicts when the models serve the lexicon."""

import pytest

from dialsense import jobs
from dialsense.operators.tagging import lexicon_loader, routed_inference, save_lexicon
from dialsense.plans import classify as P
from dialsense.sources.tables import read_table

from helpers import diff, rows


@pytest.fixture(scope="module")
def saved(spark, data_dir):
    return save_lexicon(read_table(spark, f"{data_dir}/sf0.001", "tag_lexicon"))


def test_loaded_models_give_the_flagship_verdicts(spark, data_dir, saved):
    root = f"{data_dir}/sf0.001"
    contacts = read_table(spark, root, "contact_entries")
    got = rows(P.classify_numbers(contacts, None, tagging=P.model_tagging(lexicon_loader(saved), saved)))
    want = rows(jobs.classify_all_numbers(spark, root))
    assert got == want, diff(got, want)


def test_loaded_models_can_be_routed_by_language(spark, data_dir, saved):
    root = f"{data_dir}/sf0.001"
    detector = jobs._detector(spark, root)
    tagging = P.model_tagging(lexicon_loader(saved), saved, routes=read_table(spark, root, "model_routes"), detector=detector)
    got = rows(P.classify_numbers(read_table(spark, root, "contact_entries"), None, tagging=tagging))
    want = rows(P.classify_numbers_routed(read_table(spark, root, "contact_entries"), read_table(spark, root, "tag_lexicon"),
                                          read_table(spark, root, "model_routes"), detector))
    assert got == want, diff(got, want)


def test_free_texts_take_loaded_models(spark, data_dir, saved):
    root = f"{data_dir}/sf0.001"
    samples = read_table(spark, root, "lang_samples")
    tagging = P.model_tagging(lexicon_loader(saved), saved)
    got = rows(P.classify_texts(samples, None, id_col="sample_id", tagging=tagging))
    want = rows(jobs.classify_texts(spark, root))
    assert got == want, diff(got, want)


def test_another_key_replaces_the_models_of_a_worker(spark):
    texts = spark.createDataFrame([(1, "A b", "m"), (2, "", "m"), (3, None, "m")], "id long, text string, model string")

    def always(tag):
        return lambda model: lambda batch: [[tag] * len(t.split()) for t in batch]

    for key, tag in (("first", "O"), ("second", "B-ORG")):
        found = {r["id"]: r["tags"] for r in routed_inference(texts, always(tag), key).collect()}
        assert found == {1: [tag, tag], 2: [], 3: []}


def test_an_empty_lexicon_and_an_unknown_model_know_no_token(spark, saved):
    empty = save_lexicon(spark.createDataFrame([], "model string, token string, tag string"))
    assert lexicon_loader(empty)("any")(["A b", ""]) == [["O", "O"], []]
    assert lexicon_loader(saved)("unknown")(["A b"]) == [["O", "O"]]
