import datetime as dt

from pyspark.sql import functions as F

from strata.functions import (call_url, canonical_json, content_hash, extract_url, iso_timestamp, json_field,
                              landing_path, landing_path_parts, parse_date, parse_instant, parse_json_text,
                              request_url, truncate_error)


def _one(spark, value, expr, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first().y


def test_instants_honour_offsets_and_partial_dates(spark):
    cases = {
        "2024-01-01T23:30:00-05:00": dt.datetime(2024, 1, 2, 4, 30),
        "2024-02-06T08:01:58.370+00:00": dt.datetime(2024, 2, 6, 8, 1, 58, 370000),
        "2024-02-06T08:01:58Z": dt.datetime(2024, 2, 6, 8, 1, 58),
        "2024-02-06T10:31:58+02:30": dt.datetime(2024, 2, 6, 8, 1, 58),
        "2024-02-06T08:01:58": dt.datetime(2024, 2, 6, 8, 1, 58),
        "2024-02-06": dt.datetime(2024, 2, 6),
        "1980": dt.datetime(1980, 1, 1),
        "1980-05": dt.datetime(1980, 5, 1),
        "unknown": None,
        "2024-1-5": None,
        " 2024-01-01": None,
        "2024-02-30": None,
    }
    for text, want in cases.items():
        assert _one(spark, text, parse_instant("x")) == want, text


def test_dates_take_first_day_of_partial_values(spark):
    cases = {"1980": dt.date(1980, 1, 1), "1980-05": dt.date(1980, 5, 1), "1980-05-17": dt.date(1980, 5, 17),
             "x": None, "1980-13": None, "2024-01-01T10:00:00Z": None}
    for text, want in cases.items():
        assert _one(spark, text, parse_date("x")) == want, text


def test_canonical_json_ignores_formatting(spark):
    # made-up record texts with the same content written differently
    texts = [
        '{"id":"P1","value":72,"name":"Jos\\u00e9","meta":{"lastUpdated":"2024-01-01T00:00:00Z"}}',
        '{ "meta": {"lastUpdated": "2024-01-01T00:00:00Z"}, "name": "José", "value": 72.0, "id": "P1" }',
    ]
    out = {_one(spark, t, canonical_json(parse_json_text("x"))) for t in texts}
    assert out == {'{"id":"P1","meta":{"lastUpdated":"2024-01-01T00:00:00Z"},"name":"José","value":72}'}
    alone = _one(spark, '{"v":5}', canonical_json(parse_json_text("x")))
    beside = spark.createDataFrame([('{"v":5}',), ('{"v":5.5}',)], "x string").select(
        canonical_json(parse_json_text("x")).alias("y")).collect()
    assert alone == beside[0].y == '{"v":5}'


def test_hash_is_sha256_hex(spark):
    import hashlib
    assert _one(spark, "abc", content_hash("x")) == hashlib.sha256(b"abc").hexdigest()
    assert _one(spark, None, content_hash("x")) is None


def test_malformed_and_duplicate_key_json_parse_to_null(spark):
    for text in ['{"a":1', '<html><body>error</body></html>', '{"a":1,"a":2}']:
        assert _one(spark, text, parse_json_text("x")) is None


def test_json_field_text_rules(spark):
    doc = parse_json_text("x")
    text = '{"a":{"b":[{"c":"s"}]},"n":72.50,"t":true,"o":{"k":1}}'
    assert _one(spark, text, json_field(doc, "$.a.b[0].c")) == "s"
    assert _one(spark, text, json_field(doc, "$.a.b[1].c")) is None
    assert _one(spark, text, json_field(doc, "$.n")) == "72.5"
    assert _one(spark, text, json_field(doc, "$.t")) == "true"
    assert _one(spark, text, json_field(doc, "$.o")) == '{"k":1}'
    assert _one(spark, text, json_field(doc, "$.missing")) is None


def test_urls_and_errors(spark):
    assert _one(spark, "https://h/x?a=1 failed", extract_url("x")) == "https://h/x?a=1"
    assert _one(spark, "GET https://h/x failed", extract_url("x")) == ""
    assert _one(spark, None, extract_url("x")) is None
    df = spark.createDataFrame([(None, "GET https://h/p?q=1 failed after 3 attempts"), (None, None),
                                ("ftp://x", None)], "u string, e string")
    assert [r.c for r in df.select(call_url("u", "e").alias("c")).collect()] == ["https://h/p?q=1", None, ""]
    assert len(_one(spark, "e" * 1500, truncate_error("x"))) == 1000


def test_request_and_landing_paths(spark):
    df = spark.createDataFrame([("Observation", dt.date(2024, 2, 29), 7)], "t string, d date, p int")
    r = df.select(request_url("https://records.example.test/r4", F.col("t"), F.col("d")).alias("u"),
                  landing_path("/landing", F.col("t"), F.col("d"), F.col("p")).alias("l")).first()
    assert r.u == ("https://records.example.test/r4/Observation?_count=50&_lastUpdated=ge2024-02-29"
                   "&_lastUpdated=lt2024-03-01&_sort=_lastUpdated")
    assert r.l == "/landing/Observation/2024-02-29/page_007.json"
    big = df.select(landing_path("/landing", F.col("t"), F.col("d"), F.lit(1234)).alias("l")).first().l
    assert big.endswith("page_1234.json")


def test_landing_path_parts(spark):
    df = spark.createDataFrame([("/landing/site003/Patient/2024-02-01/page_012.json",), ("/other/x.json",)],
                               "p string")
    rows = df.select(*[v.alias(k) for k, v in landing_path_parts("p").items()]).collect()
    assert tuple(rows[0]) == ("site003", "Patient", dt.date(2024, 2, 1), 12)
    assert tuple(rows[1]) == (None, None, None, None)


def test_iso_rendering_has_six_fraction_digits(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),), (dt.datetime(2024, 1, 2, 3, 4, 5, 120),)],
                               "t timestamp")
    assert [r.s for r in df.select(iso_timestamp("t").alias("s")).collect()] == [
        "2024-01-02T03:04:05.000000Z", "2024-01-02T03:04:05.000120Z"]
