"""Results of jobs over requests and corpora, each against a plain recomputation from the tables."""

import collections

import pytest
from pyspark.sql import functions as F

from dialsense import jobs
from dialsense.operators import corpus as CO
from dialsense.operators.history_sql import REFRESH_GATE_SQL
from dialsense.sources.tables import read_table

from helpers import diff, duck, norm, rows
from test_batches_and_streams import py_replay
from test_corpus import py_read_conll
from test_jobs_brute_force import _prf, _py_spans
from test_text import py_normalize_text


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def accepted(spark, root):
    return [r for r in jobs.decode_requests(spark, root).collect() if r.accepted]


@pytest.fixture(scope="module")
def new_runs(root, accepted):
    """(new runs, variants) per requested number, replayed request by request."""
    gate = {r[0]: (r[1], r[2]) for r in duck(root).sql(REFRESH_GATE_SQL).fetchall()}
    asked = collections.Counter(r.number for r in accepted)
    return {n: (py_replay(gate.get(n, (0, 0))[1], gate.get(n, (0, 0))[0], k), gate.get(n, (0, 0))[0]) for n, k in asked.items()}


def test_requests_per_number(spark, root, accepted):
    of = collections.defaultdict(list)
    for r in accepted:
        of[r.number].append(r)
    want = collections.Counter((n, len(rs), len({r.request_id for r in rs}), norm(min(r.received_at for r in rs)), norm(max(r.received_at for r in rs))) for n, rs in of.items())
    got = rows(jobs.requests_per_number(spark, root))
    assert got == want, diff(got, want)


def test_requested_contacts(spark, root, accepted):
    asked = {r.number for r in accepted}
    contacts = read_table(spark, root, "contact_entries").withColumn("shard", F.col("number").cast("string").substr(1, 5))
    got, want = rows(jobs.requested_contacts(spark, root)), rows(contacts)
    assert got == collections.Counter({r: n for r, n in want.items() if r[0] in asked})


def test_append_run_log(spark, root, new_runs):
    want = collections.Counter((n, variants, i) for n, (new, variants) in new_runs.items() for i in range(1, new + 1))
    got = rows(jobs.append_run_log(spark, root))
    assert got == want, diff(got, want)


def test_commit_batch_outputs(spark, root, new_runs):
    new = [k for k, _ in new_runs.values() if k]
    assert [tuple(r) for r in jobs.commit_batch_outputs(spark, root).collect()] == [(0, sum(new), len(new), True)]


def py_iobes(tags):
    out = []
    for i, tag in enumerate(tags):
        inside = i + 1 < len(tags) and tag != "O" and tags[i + 1] == "I-" + tag[2:]
        starts = tag[:2] == "B-" or (tag[:2] == "I-" and (i == 0 or tags[i - 1][2:] != tag[2:]))
        out.append(tag if tag == "O" else ("B-" if inside else "S-") + tag[2:] if starts else ("I-" if inside else "E-") + tag[2:])
    return out


@pytest.fixture(scope="module")
def sentences(spark, root):
    return py_read_conll([r.asDict() for r in read_table(spark, root, "conll_lines").collect()])


def test_prepare_training_corpus(spark, root, sentences):
    final = {k: (corpus, split, tokens, py_iobes(tags) if corpus == "collection3" else tags) for k, (corpus, split, tokens, tags) in sentences.items()}
    freq = collections.defaultdict(collections.Counter)
    for corpus, split, _, tags in final.values():
        freq[corpus]["O"] += 0
        if split == "train":
            freq[corpus].update(tags)
    ids = {c: {tag: i for i, (tag, _) in enumerate(sorted(f.items(), key=lambda x: (-x[1], x[0])))} for c, f in freq.items()}
    got = jobs.prepare_training_corpus(spark, root).collect()
    assert len(got) == len(final)
    batches = collections.defaultdict(collections.Counter)
    for r in got:
        corpus, split, tokens, tags = final[(r.file_name, r.sentence_no)]
        assert (r.corpus, r.split, r.tokens, r.tags) == (corpus, split, tokens, tags)
        assert r.tag_ids == [ids[corpus].get(tag, ids[corpus]["O"]) for tag in tags]
        assert (r.batch_no is None) == (split != "train")
        if split == "train":
            batches[corpus][r.batch_no] += 1
    for corpus, sizes in batches.items():
        assert sorted(sizes) == list(range(len(sizes)))
        assert all(sizes[i] == CO.BATCH_SIZES[corpus] for i in range(len(sizes) - 1))


def test_score_lexicon_tagger(spark, root, sentences):
    lexicon = {(r.model, r.token): r.tag for r in read_table(spark, root, "tag_lexicon").collect()}
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for corpus, split, tokens, tags in sentences.values():
        for model in CO.CORPUS_MODELS[corpus] if split != "train" else ():
            found = [lexicon.get((model, py_normalize_text(t)), "O") for t in tokens]
            found = [{"S-": "B-", "E-": "I-"}.get(t[:2], t[:2]) + t[2:] for t in found]
            gold, pred = set(_py_spans(tags)), set(_py_spans(found))
            for part, spans in enumerate((gold & pred, pred - gold, gold - pred)):
                for span in spans:
                    counts[(model, split, span[2])][part] += 1
                    counts[(model, split, "ALL")][part] += 1
    got = {(r.model, r.split, r.type): tuple(map(norm, r[3:])) for r in jobs.score_lexicon_tagger(spark, root).collect()}
    assert got == {k: tuple(map(norm, _prf(c))) for k, c in counts.items()}
