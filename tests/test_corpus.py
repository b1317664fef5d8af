"""Corpus parsing, tag schemes, dictionaries, batches and scores."""

import collections

import pytest
from pyspark.sql import functions as F

from dialsense.functions.tags import broken_starts, to_iobes
from dialsense.operators import corpus as CO
from dialsense.operators import metrics as M

LINES_DDL = "corpus string, split string, file_name string, line_no long, line string"


def py_read_conll(lines):
    """Sentences by the parsing rules, file by file in line order."""
    by_file = collections.defaultdict(list)
    for r in lines:
        by_file[r["file_name"]].append(r)
    out = {}
    for name, rs in by_file.items():
        rs.sort(key=lambda r: r["line_no"])
        sentence_no, in_block, tokens, tags = 0, False, [], []
        for r in rs:
            fields = r["line"].rstrip().replace("\t", " ").split()
            if not fields or fields[0] == "-DOCSTART-":
                if in_block and tokens:
                    out[(name, sentence_no)] = (r["corpus"], r["split"], tokens, tags)
                in_block, tokens, tags = False, [], []
                continue
            if not in_block:
                sentence_no, in_block = sentence_no + 1, True
            if len(fields) > 1:
                tokens, tags = tokens + [fields[0]], tags + [fields[-1]]
        if in_block and tokens:
            out[(name, sentence_no)] = (rs[-1]["corpus"], rs[-1]["split"], tokens, tags)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_conll_equals_line_by_line_parse(spark, data_dir, scale):
    lines = spark.read.parquet(f"{data_dir}/{scale}/conll_lines.parquet")
    sentences, _ = CO.read_conll(lines)
    got = {(r.file_name, r.sentence_no): (r.corpus, r.split, r.tokens, r.tags) for r in sentences.collect()}
    assert got == py_read_conll([r.asDict() for r in lines.collect()])


def test_sentence_numbers_cross_chunk_edges(spark):
    rows = [("c", "train", "f", i, line) for i, line in enumerate(
        ["-DOCSTART- -X- -X- O", "", "a B-X", "b I-X", "", "  ", "c O", "lonely", "d O\r", "", "e O"], start=1)]
    lines = spark.createDataFrame(rows, LINES_DDL)
    for chunk in (1, 2, 3, 100):
        numbered = CO.number_sentences(CO.parse_lines(lines), chunk_lines=chunk)
        got = sorted((r.line_no, r.sentence_no) for r in numbered.where(~F.col("boundary")).collect())
        assert got == [(3, 1), (4, 1), (7, 2), (8, 2), (9, 2), (11, 3)], chunk


# Gold sentences and predictions made up for the test.
GOLD = [("c", "test", "f", 1, ["Anna", "Smith", "calls", "Acme"], ["B-PER", "I-PER", "O", "B-ORG"]),
        ("c", "test", "f", 2, ["City", "Bank"], ["B-ORG", "I-ORG"])]
SENT_DDL = "corpus string, split string, file_name string, sentence_no int, tokens array<string>, tags array<string>"


def test_golden_iobes_and_scores(spark):
    gold = spark.createDataFrame(GOLD, SENT_DDL)
    iobes = {r.sentence_no: r.tags for r in CO.iobes_sentences(gold).collect()}
    assert iobes == {1: ["B-PER", "E-PER", "O", "S-ORG"], 2: ["B-ORG", "E-ORG"]}
    outputs = spark.createDataFrame(
        [(1, "m", "f", 1, GOLD[0][4], ["B-PER", "O", "O", "B-ORG"]), (2, "m", "f", 2, GOLD[1][4], ["B-ORG", "I-ORG"])],
        "output_id long, model string, file_name string, sentence_no int, tokens array<string>, pred array<string>")
    pairs = M.aligned(gold, outputs)
    span = {r.type: (r.tp, r.fp, r.fn, r.f1) for r in M.entity_f1(pairs).collect()}
    assert span["ALL"][:3] == (2, 1, 1) and abs(span["ALL"][3] - 2 / 3) < 1e-12
    token = {r.type: (r.tp, r.fp, r.fn, r.f1) for r in M.token_f1(pairs).collect()}
    assert token["ALL"][:3] == (4, 0, 1) and abs(token["ALL"][3] - 8 / 9) < 1e-12


def test_short_and_null_predictions_pad_with_o(spark):
    gold = spark.createDataFrame(GOLD[:1], SENT_DDL)
    outputs = spark.createDataFrame([(5, "m", "f", 1, ["Anna"], ["B-PER"]), (3, "n", "f", 1, ["Anna"], None)],
                                    "output_id long, model string, file_name string, sentence_no int, "
                                    "tokens array<string>, pred array<string>")
    got = {r.model: r.pred for r in M.aligned(gold, outputs).collect()}
    assert got == {"m": ["B-PER", "O", "O", "O"], "n": ["O", "O", "O", "O"]}


def test_iobes_rules_on_broken_sequences(spark):
    df = spark.createDataFrame([(["I-X", "I-X", "B-Y", "I-X", "O", "B-X", "B-X", "I-X", "Z"],)], "tags array<string>")
    row = df.select(to_iobes(F.col("tags")).alias("t"), broken_starts(F.col("tags")).alias("b")).first()
    assert row.t == ["B-X", "E-X", "S-Y", "S-X", "O", "S-X", "B-X", "E-X", "Z"]
    assert row.b == [0, 3]


def test_batches_dictionary_and_codes(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/conll_lines.parquet")
    sentences, _ = CO.read_conll(lines)
    sentences = sentences.cache()
    batches = CO.training_batches(sentences, seed=42)
    rows = batches.collect()
    train = sentences.where("split = 'train'").count()
    assert len(rows) == train == len({(r.file_name, r.sentence_no) for r in rows})
    for corpus, size in CO.BATCH_SIZES.items():
        sizes = collections.Counter(r.batch_no for r in rows if r.corpus == corpus)
        if sizes:
            last = max(sizes)
            assert sorted(sizes) == list(range(last + 1))
            assert all(v == size for b, v in sizes.items() if b != last) and 0 < sizes[last] <= size
    again = {(r.file_name, r.sentence_no): r.batch_no for r in CO.training_batches(sentences, seed=42).collect()}
    assert again == {(r.file_name, r.sentence_no): r.batch_no for r in rows}
    other = {(r.file_name, r.sentence_no): r.batch_no for r in CO.training_batches(sentences, seed=7).collect()}
    assert other != again
    vocab = CO.fit_tag_vocab(sentences).cache()
    for corpus in [r[0] for r in vocab.select("corpus").distinct().collect()]:
        ranks = [(r.tag_id, r.freq, r.tag) for r in vocab.where(F.col("corpus") == corpus).collect()]
        ranks.sort()
        assert [r[0] for r in ranks] == list(range(len(ranks)))
        assert [(-f, t) for _, f, t in ranks] == sorted((-f, t) for _, f, t in ranks)
        assert "O" in {t for _, _, t in ranks}
    decoded = CO.decode_tags(CO.encode_tags(sentences, vocab), vocab)
    known = {(r.corpus, r.tag) for r in vocab.collect()}
    for r in decoded.join(sentences.select("file_name", "sentence_no", F.col("tags").alias("orig")),
                          ["file_name", "sentence_no"]).collect():
        assert r.tags == [t if (r.corpus, t) in known else "O" for t in r.orig]
