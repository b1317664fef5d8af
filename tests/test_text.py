"""Name normalisation against a plain-Python statement of the same rules."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialsense.functions.text import full_name, normalize_name, normalize_text, split_spaces
from dialsense.operators.tagging import token_table

WS = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85")
CONTRACTIONS = {"cannot": ["can", "not"], "gimme": ["gim", "me"], "gonna": ["gon", "na"],
                "gotta": ["got", "ta"], "lemme": ["lem", "me"], "wanna": ["wan", "na"]}


def is_space(ch):
    return ch in WS or unicodedata.category(ch).startswith("Z")


def cased(ch):
    return unicodedata.category(ch) in ("Lu", "Ll", "Lt")


def py_title(token):
    out, prev_cased = [], False
    for ch in token:
        if cased(ch):
            out.append(ch.lower() if prev_cased else ch.title())
            prev_cased = True
        else:
            out.append(ch)
            prev_cased = False
    return "".join(out)


def py_normalize(first, last):
    return py_normalize_text(None if first is None or last is None else f"{first} {last}")


def py_normalize_text(text):
    text = ("fillna" if text is None else text).lower()
    kept = "".join(ch for ch in text if unicodedata.category(ch)[0] in "LN" or ch == "_" or is_space(ch))
    tokens, word = [], ""
    for ch in kept + " ":
        if is_space(ch):
            if word:
                tokens.extend(CONTRACTIONS.get(word, [word]))
            word = ""
        else:
            word += ch
    return " ".join(py_title(t) for t in tokens)


# Names made up for the test.
GOLDEN = [
    ("ООО", "«Ромашка»", "Ооо Ромашка"),
    ("anna-MARIA", "smith, jr.", "Annamaria Smith Jr"),
    ("taxi24h", "", "Taxi24H"),
    ("ivan_petrov", "3m", "Ivan_Petrov 3M"),
    ("  city ", "bank   office", "City Bank Office"),
    ("Acme", None, "Fillna"),
    ("🚕", "!!", ""),
    ("cannot", "talk", "Can Not Talk"),
    ("llc", "o'neil-SMITH", "Llc Oneilsmith"),
    ("ßtraße", "ǆemal", "Sstraße ǅemal"),
]


def test_golden_names(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in GOLDEN], "first_name string, last_name string")
    got = [r[0] for r in df.select(normalize_name("first_name", "last_name")).collect()]
    assert got == [c for _, _, c in GOLDEN]
    assert [py_normalize(a, b) for a, b, _ in GOLDEN] == [c for _, _, c in GOLDEN]


def test_full_name_keeps_empty_and_loses_null(spark):
    df = spark.createDataFrame([("taxi24h", ""), ("Acme", None), (None, "x")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["taxi24h ", None, None]


# Letters, digits, marks, symbols and spaces of scripts every supported JVM knows.
ALPHABET = ("abcxyzABCXYZ0189_'-.,!?«»\"()/&@#" + "ОООооо РомашкаИВАНиван" + "ΑΣσςΏώ" + "ßﬁǆǅǄŉİ½²٣"
            + "́̈" + "🚕😀" + " \t\n\x0b\x0c\r\x1c\x1f\x85\xa0  　")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(ALPHABET, max_size=24)),
                          st.one_of(st.none(), st.text(ALPHABET, max_size=24))), min_size=1, max_size=30))
def test_normalisation_agrees_with_python(spark, pairs):
    df = spark.createDataFrame(pairs, "first_name string, last_name string")
    got = [r[0] for r in df.select(normalize_name("first_name", "last_name")).collect()]
    assert got == [py_normalize(a, b) for a, b in pairs]


def test_documents_agree_with_python(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    got = {r[0]: r[1] for r in docs.select("doc_id", normalize_text(F.col("text"))).collect()}
    want = {r[0]: py_normalize_text(r[1]) for r in docs.collect()}
    assert got == want


def test_token_table_offsets(spark):
    texts = spark.createDataFrame([("Ооо Ромашка",), ("",), ("A Bb A",)], "text string")
    out = sorted((r.text, r.pos, r.token, r.start, r.end, r.too_long) for r in token_table(texts).collect())
    assert out == [("A Bb A", 0, "A", 0, 1, False), ("A Bb A", 1, "Bb", 2, 4, False), ("A Bb A", 2, "A", 5, 6, False),
                   ("Ооо Ромашка", 0, "Ооо", 0, 3, False), ("Ооо Ромашка", 1, "Ромашка", 4, 11, False)]
    long_text = " ".join(["W"] * 513)
    flags = token_table(spark.createDataFrame([(long_text,)], "text string")).select("too_long").distinct().collect()
    assert [r[0] for r in flags] == [True]


def test_split_spaces_of_empty_text_is_empty(spark):
    df = spark.createDataFrame([("",), ("A B",)], "t string")
    assert [r[0] for r in df.select(split_spaces(F.col("t"))).collect()] == [[], ["A", "B"]]


def test_contraction_split_only_whole_words(spark):
    df = spark.createDataFrame([("cannot", "wannabe"), ("gonna", "lemmes")], "f string, l string")
    got = [r[0] for r in df.select(normalize_name("f", "l")).collect()]
    assert got == ["Can Not Wannabe", "Gon Na Lemmes"]
