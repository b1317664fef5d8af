"""Request decoding against Python's own JSON parser, row by row, on the stored tables."""

import json
import re

import pytest

from dialsense.sources.requests import decode_requests, reject_reason_summary

MAX_LONG = 2 ** 63 - 1


def _reject_constant(name):
    raise ValueError(name)


def py_decode(body):
    """(number, reason) by the decoding rules, using the standard library parser."""
    text = body.strip(" \t\n\r")
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None, "invalid_json"
    if not isinstance(value, dict):
        return None, "not_object"
    if "number" not in value:
        return None, "missing_number"
    raw = value["number"]
    if raw is None:
        return None, "null_number"
    if isinstance(raw, bool) or not isinstance(raw, (int, str)):
        return None, "bad_format"
    digits = str(raw)
    if not re.fullmatch(r"[1-9][0-9]*", digits):
        return None, "bad_format"
    if int(digits) > MAX_LONG:
        return None, "out_of_range"
    return int(digits), None


# Message bodies, malformed ones included, made up for the test.
GOLDEN = [
    ('{"number": 79001000017}', 79001000017, "79001"),
    ('{"number": "79001000017", "x": 1}', 79001000017, "79001"),
    ('{"number": 900}', 900, "900"),
    ('{"number": "+79001000017"}', None, None),
    ('{"number": "1 OR 1=1"}', None, None),
    ('{"number": 18446744073709551615}', None, None),
    ('{"id": "1", "text": "a"}', None, None),
    ("not json", None, None),
    ('{"number": 5, "number": 7}', 7, "7"),
    ('\ufeff{"number": 5}', None, None),
    ('{"number": 1} x', None, None),
    ('[{"number": 5}]', None, None),
    ('{"number": 7.9780000010E+10}', None, None),
    ('{"number": 9223372036854775807}', 9223372036854775807, "92233"),
    ('{"number": 9223372036854775808}', None, None),
    ("", None, None),
]


def test_golden_bodies(spark):
    df = spark.createDataFrame([(i, b, None) for i, (b, _, _) in enumerate(GOLDEN)],
                               "request_id long, body string, received_at timestamp")
    got = {r.request_id: (r.number, r.shard, r.accepted) for r in decode_requests(df).collect()}
    for i, (body, number, shard) in enumerate(GOLDEN):
        assert got[i] == (number, shard, number is not None), body
        assert py_decode(body)[0] == number, body


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_stored_body_decodes_like_python(spark, data_dir, scale):
    requests = spark.read.parquet(f"{data_dir}/{scale}/number_requests.parquet")
    decoded = decode_requests(requests, keep_body=True).collect()
    assert len(decoded) == requests.count()
    for r in decoded:
        number, reason = py_decode(r.body)
        assert (r.number, r.reject_reason) == (number, reason), r.body
        assert r.accepted == (reason is None)
        assert r.shard == (None if number is None else str(number)[:5])


def test_reason_summary_counts_rows_and_ids(spark):
    rows = [(1, "not json", None), (1, "not json", None), (2, "[1]", None), (3, '{"number": 5}', None)]  # made up
    df = spark.createDataFrame(rows, "request_id long, body string, received_at timestamp")
    got = {r.category: (r.n_rows, r.n_ids) for r in reject_reason_summary(decode_requests(df)).collect()}
    assert got == {"invalid_json": (2, 1), "not_object": (1, 1)}
