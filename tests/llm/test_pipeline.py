"""The corpus pipeline as a whole and stage by stage, on documents made up for the test."""

import collections

import corpus_pipeline
import pytest
from conftest_llm import corpus, prose

from dialsense.llm.common import stored


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """500 documents: every fifth is toxic (by the stand-in word "grubber"), ten share a line, 100 and 101 are copies."""
    texts = [prose(i, 60) + (" vile grubber" if i % 5 == 0 else "") + " " + prose(i + 9999, 20) for i in range(500)]
    for i in range(201, 226, 2):
        texts[i] += "\nSubscribe to our letter"
    texts[102] = texts[101]
    path = tmp_path_factory.mktemp("tables")
    docs = corpus(spark, texts).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_each_stage_does_its_part(spark, folder):
    docs = corpus_pipeline.read_documents(spark, folder)
    columns, texts = docs.columns, {r["doc_id"]: r["text"] for r in docs.collect()}
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        seen[name] = docs.collect()
        assert docs.columns == columns or name == "packing"
    kept = {r["doc_id"] for r in seen["toxicity"]}
    assert sum(i % 5 == 0 for i in kept) <= 5 and sum(i % 5 != 0 for i in kept) >= 396
    lines = {r["doc_id"]: r for r in seen["line dedup"]}
    assert lines.keys() == kept
    assert all(r["text"] == texts[i].replace("\nSubscribe to our letter", "") and r["n_chars"] == len(r["text"]) for i, r in lines.items())
    single = {r["doc_id"] for r in seen["near duplicates"]}
    assert len(single & {101, 102}) == 1 and single | {101, 102} >= kept
    mixed = collections.Counter(r["doc_id"] for r in seen["source mix"])
    assert mixed.keys() <= single and max(mixed.values()) <= 2 and sum(mixed.values()) > len(single)
    firsts = collections.Counter(r["doc_id"] for r in seen["packing"] if r["piece"] == 0)
    assert firsts == mixed


def test_the_run_returns_packed_sequences(spark, folder):
    used = collections.defaultdict(int)
    for r in corpus_pipeline.run(spark, folder).collect():
        used[r["sequence_id"]] += r["length"]
    assert used and max(used.values()) <= 4096
    assert sum(used.values()) > 0.9 * 4096 * (len(used) - 1)
