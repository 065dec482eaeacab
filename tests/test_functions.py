"""Column expressions on hand-picked values."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clinicflow.functions import hashing
from clinicflow.functions.dates import age_group, calendar_date, month_bucket
from clinicflow.functions.fhir import reference_id
from clinicflow.functions.hashing import canonical_digests, document_digests, document_hashes
from clinicflow.functions.json import number, parse_strict
from clinicflow.functions.keys import stable_key
from clinicflow.functions.money import as_money, cents, mean_of_cents
from clinicflow.functions.text import join_present

AS_OF = dt.date(2026, 6, 17)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).collect()[0]["out"]


@pytest.mark.parametrize(
    "text,ok",
    [
        ('{"a":1}', True),
        ('  {"a":1}  ', True),
        ("[1]", True),
        ('"x"', True),
        ("null", True),
        ('{"a":1} junk', False),
        ('{"a":1}{"b":2}', False),
        ("{'a':1}", False),
        ('﻿{"a":1}', False),
        ('{"a":1,"a":2}', False),
        ('{"a":NaN}', False),
        ('{"a":1', False),
        ('{"a":1},"\\u0000end-of-document"]', False),
        ("", False),
    ],
)
def test_parse_strict(spark, text, ok):
    assert one(spark, parse_strict(F.col("v")).isNotNull(), text) is ok


@pytest.mark.parametrize(
    "birth,group",
    [
        ("2009-01-01", "0-17"),
        ("2008-12-31", "18-34"),
        ("1992-01-01", "18-34"),
        ("1991-06-01", "35-49"),
        ("1977-01-01", "35-49"),
        ("1976-01-01", "50-64"),
        ("1962-01-01", "50-64"),
        ("1961-01-01", "65+"),
        ("2999-01-01", "0-17"),
        ("1980-02-30", "unknown"),
        ("1980", "unknown"),
        (None, "unknown"),
        ("0000-01-01", "unknown"),
        ("1975-06-01T00:00:00Z", "50-64"),
    ],
)
def test_age_group_bands(spark, birth, group):
    assert one(spark, age_group(F.col("v"), AS_OF), birth) == group


def test_calendar_date_is_strict(spark):
    assert one(spark, calendar_date(F.col("v")), "1980-2-3") is None
    assert one(spark, calendar_date(F.col("v")), "1980-02-03") == dt.date(1980, 2, 3)


def test_month_keeps_written_offset(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert one(spark, month_bucket(F.col("v")), "2026-03-31T23:30:00-05:00") == "2026-03"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert one(spark, month_bucket(F.col("v")), "") == "unknown"


def test_stable_key_known_value(spark):
    assert one(spark, stable_key(F.col("v")), "patient-001") == 706755092
    assert one(spark, stable_key(F.col("v")), "") is None


@pytest.mark.parametrize(
    "payload,expected",
    [
        ('{"r":{"reference":"Patient/1"}}', "1"),
        ('{"r":"Patient/7"}', "7"),
        ('{"r":{"reference":"Patient/1/_history/2"}}', "2"),
        ('{"r":{"reference":"urn:uuid:abc"}}', "urn:uuid:abc"),
        ('{"r":{"reference":5}}', None),
        ('{"q":1}', None),
    ],
)
def test_reference_id(spark, payload, expected):
    assert one(spark, reference_id(F.parse_json(F.col("v")), "$.r"), payload) == expected


@pytest.mark.parametrize(
    "payload,expected",
    [('{"x":12.5}', 12.5), ('{"x":"12.50"}', 12.5), ('{"x":"abc"}', None), ('{"x":"<5"}', None), ('{"x":true}', None), ("{}", None)],
)
def test_number(spark, payload, expected):
    assert one(spark, number(F.parse_json(F.col("v")), "$.x"), payload) == expected


def test_join_present(spark):
    df = spark.createDataFrame([("Oslo", None), ("", "CA"), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(join_present(", ", F.col("a"), F.col("b"))).collect()] == ["Oslo", "CA", ""]


def test_money_mean_rounds_half_up(spark):
    df = spark.createDataFrame([(0.12,), (0.13,)], "a double")
    row = df.agg(F.sum(as_money(F.col("a"))).alias("t"), F.count("*").alias("n")).select(
        mean_of_cents(cents(F.col("t")), F.col("n")).alias("mean")
    ).collect()[0]
    assert row["mean"] == 0.13


def test_document_hashes_ignore_key_order_and_escapes():
    a = document_hashes('{"b": 1.0, "a": "\\u00e9"}')
    b = document_hashes('{"a":"é","b":1.0}')
    assert a == b and len(a) == 1
    assert document_hashes(bundle_text()) == [document_hashes('{"resourceType":"Patient","id":"p"}')[0], None]


def bundle_text():
    return '{"resourceType":"Bundle","entry":[{"resource":{"resourceType":"Patient","id":"p"}},{"resource":{}}]}'


def test_wide_keys_for_omop(spark):
    from clinicflow.functions.keys import wide_key
    from clinicflow.operators.omop import omop_person

    df = spark.createDataFrame([("patient-001", None, None, None, None, None)], "patient_id string, gender string, birth_date string, city string, state string, mrn string")
    narrow = omop_person(df).collect()[0].person_id
    wide = omop_person(df, key=wide_key).collect()[0].person_id
    assert narrow == 706755092 and wide > 2**31 and wide < 2**60


def test_timestamp_literals_ignore_the_session_time_zone(spark):
    import datetime as dt

    from clinicflow.functions.dates import timestamp_lit

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        moment = spark.range(1).select(timestamp_lit(dt.datetime(2026, 1, 1, 0, 0, 0, 5)).alias("t"))
        assert moment.selectExpr("unix_micros(t)").first()[0] == 1767225600000005
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_documents_share_their_json_decoders(monkeypatch):
    made = []

    class Counted(json.JSONDecoder):
        def __init__(self, **options):
            made.append(options)
            super().__init__(**options)

    monkeypatch.setattr(json, "JSONDecoder", Counted)
    digests = hashing._make_document_digests(hashing.WHITESPACE)
    found = [digests('{"b":%d.50,"a":1}' % n)[0] for n in range(10)]
    assert [text for _, text, _ in found] == ['{"b":%d.50,"a":1}' % n for n in range(10)]
    assert len(made) == 2


def test_digests_of_a_column_are_those_of_each_document(spark):
    texts = [None, "{", '{"a": 1.50}', '{"b":1,"a":2}', ' {"a":"\\u00e9"}', "[]", bundle_text(), '{"a":0.00001}', '{"resourceType":"Bundle","entry":[]}'] * 70
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1).select("i", canonical_digests("text").alias("found"))
    found = {row.i: row.found and [None if digest is None else tuple(digest) for digest in row.found] for row in rows.collect()}
    assert found == dict(enumerate(map(document_digests, texts)))
    assert found[3][0][1] == '{"b":1,"a":2}' and found[2][0][1] == '{"a":1.50}'


def test_documents_are_stripped_whatever_their_ends(spark):
    from clinicflow.functions.json import strip_ws

    texts = ['{"a": 1}', ' {"a": 1}', '{"a": 1}\u00a0', "\t[1] \n", "{", "}", "", " ", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.s for r in rows.select("i", strip_ws(F.col("t")).alias("s")).orderBy("i").collect()]
    assert got == [None if t is None else t.strip() for t in texts]


def test_small_number_keeps_its_form():
    [(_, text, written)] = document_digests('{"resourceType":"Observation","value":0.00001}')
    assert text == '{"resourceType":"Observation","value":0.00001}'
    assert written is not None
