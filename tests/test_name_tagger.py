"""Trained taggers: quality on held-out sentences and unseen names, no use of test tags, and use as a model."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dialsense import jobs
from dialsense.operators import name_tagger as NT
from dialsense.plans.classify import classify_texts, model_tagging

from test_jobs_brute_force import _py_spans

SENTENCES = "corpus string, split string, file_name string, sentence_no int, tokens array<string>, tags array<string>"


@pytest.fixture(scope="module")
def sentences(spark, data_dir):
    return jobs._sentences(spark, f"{data_dir}/sf0.01").cache()


def test_held_out_names_are_found(spark, data_dir, sentences):
    gold = {(r.file_name, r.sentence_no): r for r in sentences.collect()}
    seen = {(r.corpus, t) for r in gold.values() if r.split == "train" for t in r.tokens}
    right, found, there, new_right, new_there = (dict.fromkeys(("ontonotes", "collection3"), 0) for _ in range(5))
    got = jobs.train_name_tagger(spark, f"{data_dir}/sf0.01").collect()
    assert {(r.file_name, r.sentence_no) for r in got} == {k for k, r in gold.items() if r.split != "train"}
    for r in got:
        tokens, tags = gold[(r.file_name, r.sentence_no)].tokens, gold[(r.file_name, r.sentence_no)].tags
        assert len(r.tags) == len(tokens)
        want, spans = set(_py_spans(tags)), set(_py_spans(r.tags))
        new = {s for s in want if any((r.corpus, t) not in seen for t in tokens[s[0]:s[1]])}
        for total, part in ((right, want & spans), (found, spans), (there, want), (new_right, new & spans), (new_there, new)):
            total[r.corpus] += len(part)
    for corpus in right:
        assert 2 * right[corpus] / (found[corpus] + there[corpus]) >= 0.9, (corpus, right, found, there)
        assert new_right[corpus] >= 0.75 * new_there[corpus] > 0, (corpus, new_right, new_there)


def test_shards_learn_together_and_test_tags_are_not_used(spark, sentences):
    some = sentences.where("sentence_no <= 120")
    blind = some.withColumn("tags", F.when(F.col("split") == "train", F.col("tags")).otherwise(F.transform("tokens", lambda t: F.lit("B-NEW"))))
    first, second = (NT.train_taggers(s, rounds=2, shard=50) for s in (some, blind))
    assert all(first[c].tags == second[c].tags and (first[c].weights == second[c].weights).all() for c in first)
    assert all(t.weights.any() for t in first.values())


def test_a_corpus_without_training_sentences_gets_no_names(spark):
    rows = spark.createDataFrame([("c", "test", "f", 1, ["Anna", "calls"], ["B-PER", "O"]), ("c", "valid", "f", 2, [], [])], SENTENCES)
    assert [r["pred"] for r in NT.tag_sentences(rows, NT.train_taggers(rows)).orderBy("sentence_no").collect()] == [["O", "O"], []]
    assert NT.train_taggers(rows.limit(0)) == {}


def test_a_saved_tagger_serves_as_a_model(spark):
    # Organisations end in -corp and persons in -son, as made up for the test.
    train = [("ontonotes", "train", "f", i, [f"Ab{c}corp", "met", f"Ul{c}son"][::step], ["B-ORG", "O", "B-PERSON"][::step])
             for i, (c, step) in enumerate((c, step) for c in "abcdefghijklmnop" for step in (1, -1))]
    rows = spark.createDataFrame(train, SENTENCES)
    path = NT.save_taggers(rows, NT.train_taggers(rows))
    texts = spark.createDataFrame([(1, "zorcorp"), (2, "Petson"), (3, "")], "id long, text string")
    got = classify_texts(texts, None, tagging=model_tagging(NT.tagger_loader(path), path, "ner_ontonotes_bert"))
    assert {r["id"]: r["label"] for r in got.collect()} == {1: "org", 2: "person", 3: "person"}


def _one_by_one(tags, weights, sentences, gold=None):
    """The tags of each sentence, and the mean of the weights if they learn from ``gold`` on the way, a token at a time."""
    row = lambda mark: crc32(mark.encode()) % NT.WIDTH
    weights, late, now, found = weights.astype(float), np.zeros(weights.shape), 1, []
    for k, tokens in enumerate(sentences):
        padded, before = ["<", *tokens, ">"], ""
        found.append([])
        for i, t in enumerate(tokens, 1):
            low, (a, b) = t.lower(), (padded[i - 1], padded[i + 1])
            marks = ["", "w" + low, "1" + low[-1:], "2" + low[-2:], "3" + low[-3:], "4" + low[-4:], "5" + low[:3], "s" + NT.shape(t),
                     "b" + a, "c" + NT.shape(a), "d" + a[-3:], "e" + b, "f" + NT.shape(b), "g" + b[-3:], "t" + before]
            rows = [row(m) for m in marks]
            best = int(weights[rows].sum(axis=0).argmax())
            before = tags[best]
            found[-1].append(before)
            if gold and before != gold[k][i - 1]:
                for r in rows:
                    for column, sign in ((tags.index(gold[k][i - 1]), 1), (best, -1)):
                        weights[r, column] += sign
                        late[r, column] += sign * now
            now += 1
    return found, weights - late / now


def test_many_tokens_at_once_learn_and_tag_as_one_by_one():
    rng = np.random.default_rng(3)
    tags, words = ["O", "B-ORG", "I-ORG", "B-PER"], ["Anna", "anna", "<", ">", "12-15", "Юлия", "Corp", "of", "x", "Norcorp"]
    sentences = [[str(w) for w in rng.choice(words, n)] for n in rng.integers(0, 12, 300)]
    gold = [[tags[(len(w) + (w > "a") * i) % 4] for i, w in enumerate(s)] for s in sentences]
    start = rng.integers(-3, 4, (NT.WIDTH, len(tags))).astype(np.float32)
    given, right = (pa.array(x, pa.list_(pa.string())) for x in (sentences, gold))

    feature, tag, change = NT.Perceptron(tags, start.copy()).learned(given, right)
    learned = start.astype(float)
    learned[feature, tag] += change
    assert np.allclose(learned, _one_by_one(tags, start, sentences, gold)[1], atol=1e-9)
    assert NT.Perceptron(tags, start).tag(given).to_pylist() == _one_by_one(tags, start, sentences)[0]


def test_a_shard_passes_on_only_what_it_changed():
    """Else the shards of a large corpus would each send the whole model."""
    weights = np.ones((NT.WIDTH, 2), np.float32)
    weights[:, 0] = 2
    sentences, tags = (pa.array([x], pa.list_(pa.string())) for x in (["all", "is", "known"], ["O", "O", "O"]))
    assert [len(x) for x in NT.Perceptron(["O", "B-PER"], weights).learned(sentences, tags)] == [0, 0, 0]
