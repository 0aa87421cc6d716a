import datetime as dt

import pytest

from relayflow.functions.text import safe_name
from relayflow.functions.envelope import with_envelope
from relayflow.operators import logs
from relayflow.schemas import FRAMES
from pyspark.sql import functions as F

TS = dt.datetime(2026, 9, 7)

# (raw text, expected error, expected sender); texts are made up for the test.
CASES = [
    ('{"sender":"a"}', None, "a"),
    ("{}", None, None),
    ('{"Sender":"a"}', None, None),
    ('{"sender": ', "not_json", None),
    ("{'sender':'a'}", "not_json", None),
    ('["string"]', "not_object", None),
    ('{"sender":5}', "bad_type", None),
    ('{"string":null}', "bad_type", None),
    ('{"sender":"a","sender":"b"}', None, "b"),
    ('{"sender":"a"} x', "not_json", None),
    ('{"sender":"a"}]', "not_json", None),
    ('{"sender":"a"}]}', "not_json", None),
    ('{"sender":"a"}, {"b":1}', "not_json", None),
    ("   ", "empty", None),
    ("", "empty", None),
    (None, "empty", None),
    ('  {"sender":"a\\u00e9"}\n', None, "aé"),
    ('{"sender":"a","x":{"y":[1,2]}}', None, "a"),
    ('{"a":NaN}', "not_json", None),
    ("null", "not_object", None),
]


def test_envelope_validity(spark):
    rows = [("r", i, TS, "c", "frame", raw) for i, (raw, _, _) in enumerate(CASES)]
    df = logs.ingest_frames(spark.createDataFrame(rows, FRAMES))
    got = {r.seq: (r.error, r.sender) for r in df.collect()}
    for i, (raw, err, sender) in enumerate(CASES):
        assert got[i] == (err, sender), raw


def test_open_close_rows_are_valid_and_unflagged(spark):
    rows = [("r", 1, TS, "c", "open", None), ("r", 2, TS, "c", "close", None)]
    out = logs.ingest_frames(spark.createDataFrame(rows, FRAMES)).collect()
    assert all(r.error is None and not r.is_parcel and not r.is_announce for r in out)


def test_parcel_and_announce_flags(spark):
    rows = [
        ("r", 1, TS, "c", "frame", '{"sender":"a","string":""}'),
        ("r", 2, TS, "c", "frame", '{"file":"","filename":"x"}'),
        ("r", 3, TS, "c", "frame", '{"recipient":"b"}'),
    ]
    out = {r.seq: (r.is_parcel, r.is_announce) for r in logs.ingest_frames(spark.createDataFrame(rows, FRAMES)).collect()}
    assert out == {1: (True, True), 2: (True, False), 3: (False, False)}


def test_repeated_rows_count_once(spark):
    row = ("r", 1, TS, "c", "frame", '{"sender":"a"}')
    df = spark.createDataFrame([row, row], FRAMES)
    assert logs.ingest_frames(df).count() == 1
    dup = logs.log_duplicate_rows(df).collect()
    assert [(d.copies, d.same, d.kind) for d in dup] == [(2, True, "frame")]


@pytest.mark.parametrize(
    "name,cleaned",
    [
        ("a.txt", "a.txt"), ("../../etc/passwd", "passwd"), (".bashrc", "bashrc"), ("dir/.hidden", "hidden"),
        ("dir/sub/", "sub"), ("report.", "report"), ("a/..", "a"), ("a/../b", "b"), ("a\\b.txt", "a\\b.txt"),
        ("...", ""),
    ],
)
def test_safe_name(spark, name, cleaned):
    got = spark.createDataFrame([(name,)], "n string").select(safe_name(F.col("n")).alias("s")).first().s
    assert got == cleaned


def test_a_message_with_a_large_file_is_valid(spark):
    # Made-up frame: 25 million characters of base64.
    raw = F.concat(F.lit('{"recipient":"a","id":"1","filename":"f","file":"'), F.repeat(F.lit("QUJD"), F.lit(6_250_000)), F.lit('"}'))
    row = with_envelope(spark.range(1).select(raw.alias("raw"))).select("error", "is_parcel", F.length("file").alias("n")).first()
    assert tuple(row) == (None, True, 25_000_000)
