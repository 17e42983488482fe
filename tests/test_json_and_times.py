"""Rules for whole JSON values, instants and pages that a load must keep apart."""
import datetime as dt
import json

from pyspark.sql import functions as F

from strata.functions import canonical_json, json_literal, parse_instant, parse_json_text
from strata.operators import landing as land
from strata.plans import landing
from strata.session import new_work_dir
from strata.sources.sinks import land_raw
from strata.sources.tables import LANDING_SCHEMA

DAY = dt.date(2024, 1, 2)
AT = dt.datetime(2024, 1, 2, 21, 30)


def _page(body, number=1, source="/landing/s/Patient/2024-01-02/page_001.json"):
    return ("Patient", DAY, number, f"u{number}", AT, AT, "SUCCESS", None, body, source)


def test_text_after_a_json_value_makes_it_invalid(spark):
    texts = ['{"a":1}', ' [1, 2] ', '"x"', '{"a":1} xyz', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}] x', '', '{', None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    valid = {r.i for r in rows.filter(parse_json_text("t").isNotNull()).collect()}
    assert valid == {0, 1, 2}


def test_instants_do_not_depend_on_the_session_zone(spark):
    texts = ["2024", "2024-05", "2024-05-06", "2024-05-06T10:11", "2024-05-06T10:11:12.1234567891234",
             "2024-05-06T10:11:12+05:30", "2024-05-06T10:11:12Z", "2024-05-06 10:11:12", "x"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", F.unix_micros(parse_instant("t")).alias("m"))
    try:
        results = []
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([r.m for r in rows.orderBy("i").collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1]
    micros = lambda *x: int(dt.datetime(*x, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert results[0] == [micros(2024, 1, 1), micros(2024, 5, 1), micros(2024, 5, 6), micros(2024, 5, 6, 10, 11),
                          micros(2024, 5, 6, 10, 11, 12) + 123456, micros(2024, 5, 6, 4, 41, 12), micros(2024, 5, 6, 10, 11, 12), None, None]


def test_next_link_without_url_is_not_the_last_page(spark):
    pages = spark.createDataFrame([_page('{"link":[{"relation":"next"}],"entry":[]}')], LANDING_SCHEMA)
    assert [r.complete for r in land.slice_completeness(pages).collect()] == [False]


def test_days_with_only_empty_pages_count_as_fetched(spark):
    folder = new_work_dir(spark, "empty-pages")
    spark.createDataFrame([_page('{"entry":[]}'), _page("<html>", 2)], LANDING_SCHEMA).write.parquet(f"{folder}/landing_pages.parquet")
    assert [tuple(r) for r in landing.refetch_overlap(spark, folder).collect()] == [("Patient", DAY, 1, 0, 0, None)]


def test_numbers_have_one_canonical_form_outside_strings(spark):
    forms = {"1e2": "100", "100.0": "100", "-0.0": "0", "1.5E+3": "1500", "1e30": "1" + "0" * 30, "1e-7": "1e-7", "0.0000001": "1e-7",
             "1.20e-4": "0.00012", "0.00012": "0.00012", "7.10": "7.1", "12345678.9012e0": "12345678.9012", "-2.5e-9": "-2.5e-9",
             "0.1000000000000000055511151231257827": "0.1", "12345678901234567890": "12345678901234567890", "72": "72"}
    name = r'5.0, 1E2] \"1.0\" \\'  # made-up text that looks like numbers
    texts = [f'{{"b":[{number}, {number}],"a":"{name}", "{name}" : {number}}}' for number in forms]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", canonical_json(parse_json_text("t")).alias("c"))
    expected = [f'{{"{name}":{n},"a":"{name}","b":[{n},{n}]}}' for n in forms.values()]
    assert [r.c for r in rows.orderBy("i").collect()] == expected
    assert spark.range(1).select(canonical_json(F.try_parse_json(F.lit("1e2")))).first()[0] == "100"


def test_fields_keep_the_literal_of_a_number(spark):
    numbers = ["72.0", "7.10", "1e2", "-0", "1.5E+3", "12345678901234567890.10", "72", "0.5", "true"]
    text = r'5.0, 1E2] \"1.0\" \\'  # made-up text that looks like numbers
    rows = spark.createDataFrame([(i, f'{{"{text}": 1.0, "a": [{{"b" : {n} }}, {n}], "t":"{text}"}}') for i, n in enumerate(numbers)], "i int, t string")
    doc = parse_json_text("t")
    found = rows.orderBy("i").select(*[json_literal(doc, "t", p).alias(c) for c, p in (
        ("b", "$.a[0].b"), ("item", "$.a[1]"), ("text", "$.t"), ("none", "$.x.y"))]).collect()
    assert [(r.b, r.item) for r in found] == [(n, n) for n in numbers]
    assert {(r.text, r.none) for r in found} == {(json.loads(f'"{text}"'), None)}
