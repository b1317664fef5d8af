"""Language detection quality and determinism; sketch estimates within their stated error."""

import collections
import math

from pyspark.sql import functions as F

from dialsense import jobs
from dialsense.operators import language as L


def test_held_out_accuracy(spark, data_dir):
    acc = jobs.detection_accuracy(spark, f"{data_dir}/sf0.01").collect()
    n = sum(r.n for r in acc)
    correct = sum(r.n_correct for r in acc)
    assert n > 0 and correct / n >= 0.93


def test_detection_is_deterministic_and_null_without_evidence(spark, data_dir):
    samples = spark.read.parquet(f"{data_dir}/sf0.01/lang_samples.parquet")
    profiles = L.prepare_detector(L.fit_profiles(samples.where(~L.is_held_out(F.col("sample_id")))))
    first = sorted(tuple(r) for r in L.detect_language(samples, profiles).select("sample_id", "text", "detected").collect()
                   if r[1] is not None)
    again = sorted(tuple(r) for r in L.detect_language(samples.repartition(3), profiles)
                   .select("sample_id", "text", "detected").collect() if r[1] is not None)
    assert first == again
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "∑∑∑ ⊕⊕")], "sample_id long, text string")
    got = {r.sample_id: r.detected for r in L.detect_language(odd, profiles).collect()}
    assert got == {1: None, 2: None, 3: None}


def test_ngrams_of_padded_words(spark):
    df = spark.createDataFrame([("Ab c",)], "t string")
    got = sorted(df.select(L.text_ngrams(F.col("t"))).first()[0])
    assert got == sorted(["a", "b", " a", "ab", "b ", " ab", "ab ", "c", " c", "c ", " c "])


def test_distinct_owner_estimates(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {r.number: r.est_owners for r in jobs.approx_distinct_owners(spark, root).collect()}
    contacts = spark.read.parquet(f"{root}/contact_entries.parquet").where("profile_id <> 0")
    exact = {r[0]: r[1] for r in contacts.groupBy("number").agg(F.countDistinct("profile_id")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_top_token_shares(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = jobs.normalize_names(spark, root).collect()
    weight = collections.Counter()
    for r in texts:
        for tok in (r.text.split(" ") if r.text else []):
            weight[tok] += r["count"]
    total = sum(weight.values())
    got = {r.token: r.est_share for r in jobs.approx_top_name_tokens(spark, root).collect()}
    for tok, w in weight.items():
        share = w / total
        if share >= 0.01:
            assert tok in got and abs(got[tok] - share) <= 0.1 * share
        if share < 0.005:
            assert tok not in got


def test_variant_quantiles(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    values = sorted(r.n_variants for r in jobs.variant_counts(spark, root).collect())
    row = jobs.approx_variant_quantiles(spark, root).first()
    n = len(values)
    assert row.n_numbers == n and row.max_variants == values[-1]
    for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions and min(abs(p - q * n) for p in positions) <= math.ceil(0.01 * n)


def test_profiles_cut_each_distinct_word_once(spark):
    samples = spark.createDataFrame([("xx", "ab ab"), ("xx", "AB c"), ("yy", "c")], "lang string, text string")
    profiles = L.fit_profiles(samples)
    assert {tuple(r) for r in profiles.where("ngram IN ('ab', ' c ')").collect()} == {("xx", "ab", 3), ("xx", " c ", 1), ("yy", " c ", 1)}
    assert "word#" in profiles._jdf.queryExecution().optimizedPlan().toString().split("Generate explode(filter")[1].split("Generate")[0].split("Aggregate")[1]
