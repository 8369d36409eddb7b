"""Publishing jobs end to end on small landed feeds written by the test."""

import datetime as dt
import os

import pytest
from curatio.plans.pipeline import Zones, read_validation_history, run_feed
from curatio.sources import snapshots

LANDED = "line_id bigint, source_file string, line_no bigint, line string, landed_at timestamp_ntz"
TS = dt.datetime(2026, 5, 1, 8, 0, 0)


def _land(spark, folder, feed, lines):
    rows = [(i + 1, f"{feed}/2026-05-01/drop-1.json", i + 1, line, TS) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LANDED).write.parquet(os.path.join(folder, f"{feed}.parquet"))


def test_passing_feed_is_published_and_profiled(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land(
        spark,
        landing,
        "product_feed",
        [
            '{"ProductId": 901,"Name": "Kettle","ManufacturedCountry": "DE","WeightGrams": 740 },',
            '{"ProductId": 902,"Name": "Whisk","ManufacturedCountry": "FR","WeightGrams": 60 },',
            '{"ProductId": 902,"Name": "Whisk","ManufacturedCountry": "FR","WeightGrams": 60 },',
            '{"ProductId": "903","Name": "Pan","ManufacturedCountry": "FR","WeightGrams": 60 },',
            "",
        ],
    )
    zones = Zones(os.path.join(scratch_dir, "zones"))
    run = run_feed(spark, landing, "product_feed", "2027-01-01 00:00:00", zones, "20270101T000000000000Z")
    assert run.passed and run.snapshot
    published = snapshots.read_latest_snapshot(spark, zones.curated, "products")
    assert sorted(r["ProductId"] for r in published.collect()) == [901, 902]
    quarantined = spark.read.option("header", True).option("escape", '"').csv(run.quarantine).collect()
    assert [(r["line_no"], r["reasons"]) for r in quarantined] == [("4", "ProductId:type")]
    profile = snapshots.read_latest_snapshot(spark, zones.profiles, "products")
    assert {r["column"] for r in profile.collect()} == {
        "ProductId", "Name", "ManufacturedCountry", "WeightGrams", "CreatedTimeStamp"
    }
    history = read_validation_history(spark, zones)
    assert history.where("table = 'products'").count() == 13


def _country_line(code, currency, name):
    import json

    from curatio.plans.retail import COUNTRY_MEASURES

    obj = {"Country": code, "Currency": currency, "Name": name, "Region": "NORTH", "Population": 1000}
    obj.update({m: 1.5 for m in COUNTRY_MEASURES})
    return json.dumps(obj) + ","


def test_full_refresh_publishes_when_every_gate_passes(spark, scratch_dir):
    from curatio.plans.pipeline import run_full_refresh

    landing = os.path.join(scratch_dir, "landing")
    _land(spark, landing, "sale_feed", ['{"SaleId": 1, "OrderId": 10, "ProductId": 7, "Quantity": 2},',
                                         '{"SaleId": 2, "OrderId": 11, "ProductId": 7, "Quantity": 3}'])
    _land(spark, landing, "order_feed", ['{"OrderId": 10, "CustomerId": 100, "Date": "2026-04-01"},',
                                          '{"OrderId": 11, "CustomerId": 200, "Date": "2026-04-02"}'])
    _land(spark, landing, "customer_feed", [
        '{"CustomerId": 100, "Active": true, "Name": "Ada", "Address": "1 Road", "City": "X", "Country": "AA", "Email": "a@x"},',
        '{"CustomerId": 200, "Active": false, "Name": "Bo", "Address": "2 Road", "City": "Y", "Country": "BB", "Email": "b@y"}',
    ])
    _land(spark, landing, "product_feed", ['{"ProductId": 7, "Name": "Kettle", "ManufacturedCountry": "DE", "WeightGrams": 600}'])
    _land(spark, landing, "country_feed", [_country_line("AA", "USD", "Aland"), _country_line("BB", "JPY", "Bland")])
    zones = Zones(os.path.join(scratch_dir, "zones"))
    run = run_full_refresh(spark, landing, "2027-01-01 00:00:00", zones, "20270101T000000000000Z")
    assert all(f.passed for f in run.feeds.values())
    assert run.published and not run.failed
    abt = snapshots.read_latest_snapshot(spark, zones.consumable, "abt")
    got = {r["SaleId"]: (str(r["QuantityOverMainCountriesQuantityPercentage"]), str(r["ProductWeightGramsPerSaleQuantity"])) for r in abt.collect()}
    assert got == {1: ("1.000000", "300.000000"), 2: ("1.500000", "200.000000")}
    assert snapshots.read_latest_snapshot(spark, zones.profiles, "abt").count() == 38
