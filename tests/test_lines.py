"""Line scanning, key normalisation and row contracts against a brute-force model."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import line_model
from curatio.plans import feeds as feed_jobs
from curatio.plans.retail import FEEDS
from curatio.sources.json_lines import scan_lines

EDGE_LINES = [
    '{"a":1}',
    '{"a":1},',
    '{"a":1},\r',
    '{"a":1} ,  \r',
    "   ",
    "",
    ",",
    '{"a":',
    '{"a":1} junk',
    "[1]",
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1}{"b":2}',
    '{"a":1}]',
    '{"a":1,}',
    '{"a": 01}',
    '  {"a":1}',
    "null",
    '"text"',
    '{"a":"x\ty"}',
    '{"a":1,"b":2,"a":3}',
    '{"a":123456789012345678901234567890}',
    '{"a":{"b":[1,2,{"c":null}]}}',
    '{"a":1},,',
    "{}",
]


def _frame(spark, lines):
    rows = [(i, "f.json", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no bigint, line string").withColumn(
        "landed_at", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz")
    )


def test_status_and_keys_match_model(spark):
    out = {r["line_id"]: r for r in scan_lines(_frame(spark, EDGE_LINES)).collect()}
    for i, line in enumerate(EDGE_LINES):
        status, _ = line_model.parse(line)
        assert out[i]["status"] == status, (line, out[i]["status"], status)
        assert list(out[i]["keys"]) == line_model.raw_keys(line), line


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("Area (sq. mi.)", "AreaSqMi"),
        ("GDP ($ per capita)", "GDPPerCapita"),
        ("Literacy (%)", "Literacy"),
        ("sale_id", "saleId"),
        ("_id", "Id"),
        ("a-b/c", "a-b/c"),
        ("Sale Id", "SaleId"),
        ("Order (Id)", "OrderId"),
        ("Product.Id", "ProductId"),
        ("SALE_ID", "SALEID"),
        ("a__b", "aB"),
        ("x_", "x"),
    ],
)
def test_normalize_key(spark, raw, expected):
    from curatio.functions.json_text import normalize_key

    got = spark.createDataFrame([(raw,)], "k string").select(normalize_key(F.col("k"))).first()[0]
    assert got == expected == line_model.normalize(raw)


def _contract_fields(feed):
    return [(f.name, f.kind, f.nullable) for f in FEEDS[feed].contract.fields]


CONTRACT_LINES = [
    '{"SaleId": 1, "OrderId": 2, "ProductId": 3, "Quantity": 4}',
    '{"SaleId": "1", "OrderId": 2.0, "ProductId": true, "Quantity": null}',
    '{"Sale Id": 1, "Order (Id)": 2, "Product.Id": 3}',
    '{"SaleId": 1, "OrderId": 2, "ProductId": 3, "Quantity": 4, "Quantity": "x"}',
    '{"SaleId": 1, "OrderId": 2, "ProductId": 3, "Quantity (units)": 4, "Quantity": 5}',
    '{"SaleId": 9223372036854775808, "OrderId": 1e2, "ProductId": -0, "Quantity": -7}',
    '{"SaleId": 1, "OrderId": 2, "ProductId": 3, "Quantity": 4, "Note": "extra"}',
    '{"SaleId": 1, "OrderId": 2, "ProductId": 3, "Quantity": 4',
]


def test_strict_contract_matches_model(spark):
    from curatio.plans.feeds import parse_feed

    out = {r["line_id"]: r for r in parse_feed(_frame(spark, CONTRACT_LINES), "sale_feed").collect()}
    fields = _contract_fields("sale_feed")
    for i, line in enumerate(CONTRACT_LINES):
        status, errors, record = line_model.check(line, fields)
        assert list(out[i]["errors"]) == errors, (line, out[i]["errors"])
        assert out[i]["valid"] == (status == "object" and not errors)
        if record:
            assert out[i]["record"].asDict() == record


COUNTRY_BASE = {
    "Country": "AB",
    "Currency": "USD",
    "Name": "Aland",
    "Region": "NORTH  ",
    "Population": 10,
    **{m: 1.5 for m in ["AreaSqMi", "PopDensityPerSqMi", "CoastlineCoastPerAreaRatio", "NetMigration"]},
    **{
        m: None
        for m in [
            "InfantMortalityPer1000Births",
            "GDPPerCapita",
            "Literacy",
            "PhonesPer1000",
            "Arable",
            "Crops",
            "Other",
            "Climate",
            "Birthrate",
            "Deathrate",
            "Agriculture",
            "Industry",
            "Service",
        ]
    },
}


def _country(**changes):
    import json

    obj = dict(COUNTRY_BASE)
    for k, v in changes.items():
        if v is ...:
            obj.pop(k)
        else:
            obj[k] = v
    return json.dumps(obj)


def test_lax_contract_matches_model(spark):
    from curatio.plans.feeds import parse_feed

    lines = [
        _country(),
        _country(Population="12"),
        _country(Population=12.0),
        _country(Population=12.5),
        _country(Population="1,234"),
        _country(Population=True),
        _country(Population="+7"),
        _country(Literacy="0.52"),
        _country(Literacy="0,52"),
        _country(Literacy=True),
        _country(Literacy=...),
        _country(Name=5),
        _country(Population=None),
        _country(Population=99999999999999999999),
        _country(Literacy=3),
    ]
    out = {r["line_id"]: r for r in parse_feed(_frame(spark, lines), "country_feed").collect()}
    fields = _contract_fields("country_feed")
    for i, line in enumerate(lines):
        status, errors, record = line_model.check(line, fields)
        assert list(out[i]["errors"]) == errors, (line, out[i]["errors"], errors)
        if record:
            got = out[i]["record"].asDict()
            assert got["Population"] == record["Population"]
            assert got["Literacy"] == record["Literacy"]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_feeds_match_model(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    for feed in feed_jobs.ALL_FEEDS:
        parsed = feed_jobs.parse_feed(feed_jobs.read_feed(spark, root, feed), feed)
        got = parsed.select("line_id", "line", "status", "errors", "keys").toPandas()
        fields = _contract_fields(feed)
        for row in got.itertuples():
            status, errors, _ = line_model.check(row.line, fields)
            assert row.status == status, (feed, row.line)
            assert list(row.errors) == errors, (feed, row.line, row.errors, errors)
            assert list(row.keys) == line_model.raw_keys(row.line), (feed, row.line)


def test_curated_matches_model(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    for feed in feed_jobs.ALL_FEEDS:
        landed = feed_jobs.read_feed(spark, root, feed)
        fields = _contract_fields(feed)
        expected = set()
        for (line,) in landed.select("line").toLocalIterator():
            status, errors, record = line_model.check(line, fields)
            if status == "object" and not errors:
                vals = []
                for name, kind, _ in fields:
                    v = record[name]
                    if kind == "lax_float":
                        v = 0.0 if v is None else v
                        v = _round_half_away(v * 100) / 100
                    vals.append(v)
                expected.add(tuple(vals))
        got = feed_jobs.curate_feed(spark, root, feed, "2026-12-31 00:00:00").drop("CreatedTimeStamp")
        rows = {tuple(r) for r in got.collect()}
        assert got.count() == len(rows)
        assert rows == expected, feed


def _round_half_away(x: float) -> float:
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def test_curated_is_independent_of_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    landed = feed_jobs.read_feed(spark, root, "sale_feed")
    a = feed_jobs.curate_parsed(feed_jobs.parse_feed(landed, "sale_feed"), "sale_feed", "2026-12-31 00:00:00")
    b = feed_jobs.curate_parsed(
        feed_jobs.parse_feed(landed.repartition(7).orderBy(F.rand(3)), "sale_feed"), "sale_feed", "2026-12-31 00:00:00"
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert isinstance(a.toPandas(), pd.DataFrame)
