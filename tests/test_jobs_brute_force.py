"""Jobs without reference SQL, checked against plain-Python recomputation or another job."""

import collections

import pytest
from pyspark.sql import functions as F

from dialsense import jobs
from dialsense.operators import corpus as CO
from dialsense.operators import metrics as M
from dialsense.plans.classify import classify_numbers_routed
from dialsense.sources import shards as SH
from dialsense.sources.tables import SchemaMismatch, read_table

from test_corpus import py_read_conll
from test_text import py_normalize_text

SF = "sf0.01"


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/{SF}"


@pytest.fixture(scope="module")
def flagship(spark, root):
    return {r.number: tuple(r) for r in jobs.classify_all_numbers(spark, root).collect()}


def test_routed_inference_equals_declared_route_tagging(spark, root):
    routed = {r.id: (r.model, r.tokens, r.tags) for r in jobs.routed_inference(spark, root).collect()}
    declared = {r.sample_id: (r.model, r.tokens, r.tags) for r in jobs.tag_by_declared_route(spark, root).collect()}
    assert routed == declared


def test_routing_with_one_lexicon_everywhere_equals_flagship(spark, root, flagship):
    lexicon = read_table(spark, root, "tag_lexicon").where(F.col("model") == jobs.DEFAULT_MODEL)
    same = lexicon.select(F.explode(F.array(*[F.lit(m) for m in jobs.TG.MODELS])).alias("model"), "token", "tag")
    detector = jobs._detector(spark, root)
    routed = classify_numbers_routed(read_table(spark, root, "contact_entries"), same,
                                     read_table(spark, root, "model_routes"), detector)
    assert {r.number: tuple(r) for r in routed.collect()} == flagship


def test_single_number_and_requested_numbers_match_flagship(spark, root, flagship):
    one = jobs.lookup_number_verdict(spark, root).collect()
    assert [tuple(r) for r in one] == ([flagship[jobs.LOOKUP_NUMBER]] if jobs.LOOKUP_NUMBER in flagship else [])
    for r in jobs.classify_requested_numbers(spark, root).collect():
        if r.has_contacts:
            assert (r.label, r.weight, r.status) == flagship[r.number][2:]
        else:
            assert r.number not in flagship and r.label is None


def test_shard_store_round_trip(spark, root):
    shards = jobs.write_contact_shards(spark, root).collect()
    contacts = read_table(spark, root, "contact_entries")
    stored = SH.read_shards(spark, jobs._shard_store(spark, root))

    def key(r):
        return tuple(r[c] for c in jobs.C.CONTACT_COLUMNS)

    assert collections.Counter(map(key, stored.collect())) == collections.Counter(map(key, contacts.collect()))
    assert all(r.shard == str(r.number)[:5] for r in stored.select("shard", "number").collect())
    assert sum(r.n_rows for r in shards) == contacts.count()


def test_schema_check_counts_and_rejects_wrong_files(spark, root, tmp_path):
    got = {r.problem: r.n_rows for r in jobs.contacts_schema_check(spark, root).collect()}
    rows = read_table(spark, root, "contact_entries").collect()
    bad_number = sum(1 for r in rows if r.number is not None and not 0 < r.number <= 999_999_999_999_999)
    negative = sum(1 for r in rows if r.profile_id is not None and r.profile_id < 0)
    good = sum(1 for r in rows if r.number is not None and 0 < r.number <= 999_999_999_999_999
               and not (r.profile_id is not None and r.profile_id < 0))
    assert got == {"null_number": sum(r.number is None for r in rows), "bad_number": bad_number,
                   "negative_profile": negative, "good": good}
    wrong = tmp_path / "tables"
    spark.createDataFrame([("1", "a")], "number string, first_name string").write.parquet(
        str(wrong / "contact_entries.parquet"))
    with pytest.raises(SchemaMismatch):
        jobs.contacts_schema_check(spark, str(wrong))


def test_fitted_lexicon_by_hand(spark, root):
    lines = read_table(spark, root, "conll_lines")
    sentences = py_read_conll([r.asDict() for r in lines.collect()])
    counts = collections.defaultdict(collections.Counter)
    for corpus, split, tokens, tags in sentences.values():
        if split != "train":
            continue
        for tok, tag in zip(tokens, tags):
            norm = py_normalize_text(tok)
            if norm and " " not in norm:
                counts[(corpus, norm)][tag] += 1
    want = {}
    for (corpus, token), c in counts.items():
        tag, freq = min(c.items(), key=lambda kv: (-kv[1], kv[0]))
        for model in CO.CORPUS_MODELS[corpus]:
            want[(model, token)] = (tag, freq, sum(c.values()))
    got = {(r.model, r.token): (r.tag, r.freq, r.n) for r in jobs.fit_lexicon_from_corpus(spark, root).collect()}
    assert got == want


def _py_spans(tags):
    out, i = [], 0
    while i < len(tags):
        t = tags[i]
        if t[:2] in ("B-", "I-"):
            typ, j = t[2:], i + 1
            while j < len(tags) and tags[j] == "I-" + typ:
                j += 1
            out.append((i, j, typ))
            i = j
        else:
            i += 1
    return out


def _prf(c):
    tp, fp, fn = c
    return (tp, fp, fn, tp / (tp + fp) if tp + fp else None, tp / (tp + fn) if tp + fn else None,
            2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else None)


def test_scores_by_hand(spark, root):
    lines = read_table(spark, root, "conll_lines")
    gold = {k: v for k, v in py_read_conll([r.asDict() for r in lines.collect()]).items()
            if v[1] in ("valid", "test")}
    best = {}
    for r in read_table(spark, root, "tagger_outputs").collect():
        key = (r.model, r.file_name, r.sentence_no)
        if key not in best or r.output_id < best[key][0]:
            best[key] = (r.output_id, r.pred)
    span, token = collections.defaultdict(lambda: [0, 0, 0]), collections.defaultdict(lambda: [0, 0, 0])
    for (model, fname, sno), (_, pred) in best.items():
        if (fname, sno) not in gold:
            continue
        _, split, _, tags = gold[(fname, sno)]
        pred = [(pred[i] if pred is not None and i < len(pred) and pred[i] is not None else "O")
                for i in range(len(tags))]
        g, p = set(_py_spans(tags)), set(_py_spans(pred))
        for s in p:
            span[(model, split, s[2])][0 if s in g else 1] += 1
        for s in g - p:
            span[(model, split, s[2])][2] += 1
        for gt, pt in zip(tags, pred):
            gx = None if gt == "O" else gt.split("-", 1)[-1]
            px = None if pt == "O" else pt.split("-", 1)[-1]
            if px is not None:
                token[(model, split, px)][0 if gx == px else 1] += 1
            if gx is not None and gx != px:
                token[(model, split, gx)][2] += 1
    for counts in (span, token):
        for model, split in {(m, s) for m, s, _ in list(counts)}:
            total = [0, 0, 0]
            for (m, s, _), c in list(counts.items()):
                if (m, s) == (model, split):
                    total = [a + b for a, b in zip(total, c)]
            counts[(model, split, "ALL")] = total
    pairs = M.aligned(jobs._sentences(spark, root).where(F.col("split").isin("valid", "test")),
                      read_table(spark, root, "tagger_outputs"))
    for result, counts in ((M.entity_f1(pairs), span), (M.token_f1(pairs), token)):
        got = {(r.model, r.split, r.type): tuple(round(x, 12) if isinstance(x, float) else x for x in r[3:])
               for r in result.collect()}
        want = {k: tuple(round(x, 12) if isinstance(x, float) else x for x in _prf(v)) for k, v in counts.items()}
        assert got == want


def test_alignment_and_tag_stats_by_hand(spark, root):
    lines = read_table(spark, root, "conll_lines")
    sentences = py_read_conll([r.asDict() for r in lines.collect()])
    outputs = read_table(spark, root, "tagger_outputs").collect()
    first = {}
    for r in sorted(outputs, key=lambda r: r.output_id):
        first.setdefault((r.model, r.file_name, r.sentence_no), r.output_id)
    want = {}
    for r in outputs:
        gold = sentences.get((r.file_name, r.sentence_no))
        if gold is None:
            status = "no_sentence"
        elif r.pred is None:
            status = "null_pred"
        elif len(r.pred) != len(r.tokens):
            status = "length_mismatch"
        elif len(r.tokens) < len(gold[2]) and gold[2][:len(r.tokens)] == r.tokens:
            status = "truncated"
        elif r.tokens != gold[2]:
            status = "token_mismatch"
        elif first[(r.model, r.file_name, r.sentence_no)] != r.output_id:
            status = "duplicate"
        else:
            status = "ok"
        want[r.output_id] = status
    assert {r.output_id: r.status for r in jobs.tagger_output_alignment(spark, root).collect()} == want
    stats = collections.defaultdict(lambda: [0, 0])
    for corpus, split, _, tags in sentences.values():
        for tag in tags:
            stats[(corpus, split, tag)][0] += 1
        for tag in set(tags):
            stats[(corpus, split, tag)][1] += 1
    got = {(r.corpus, r.split, r.tag): [r.n_tokens, r.n_sentences] for r in jobs.corpus_tag_stats(spark, root).collect()}
    assert got == dict(stats)


def test_tagger_agreement_counts(spark, root, flagship):
    rows = {r.tagger: r for r in jobs.tagger_agreement(spark, root).collect()}
    fitted = {r.number: tuple(r) for r in jobs.classify_numbers_with_fitted_lexicon(spark, root).collect()}
    same = sum(1 for k, v in fitted.items() if k in flagship and v[4] == flagship[k][4])
    assert rows["fitted_lexicon"].n_numbers == len(fitted.keys() & flagship.keys())
    assert rows["fitted_lexicon"].n_same_status == same
    assert set(rows) == {"routed", "fitted_lexicon"}
