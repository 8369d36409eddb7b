"""Histories, replays, backfills and deliveries on small feeds; all lines are made up."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from line_model import check
from pyspark.sql import functions as F

from curatio.jobs import change_history
from curatio.operators.profile import profile_columns, profile_top_values
from curatio.plans import retail
from curatio.plans.backfill import backfill
from curatio.plans.feeds import curate_parsed, parse_feed
from curatio.sources import snapshots
from curatio.sources.json_lines import LANDED_SCHEMA, read_text_lines, scan_lines

RUN_TS = "2027-01-01 00:00:00"
KETTLE = '{"ProductId": 1, "Name": "Kettle", "ManufacturedCountry": "DE", "WeightGrams": 700},'


def landed(spark, lines):
    """Lines of a feed, each text alone or with the day on which it landed."""
    lines = [line if isinstance(line, tuple) else (line, "2026-01-05") for line in lines]
    rows = [(i, "drop.json", i, text, dt.datetime.fromisoformat(day)) for i, (text, day) in enumerate(lines)]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def plain_versions(lines):
    """(key, version, valid_from, valid_to, changed, lines) of ``(key, time, tie, *values)``."""
    records = defaultdict(list)
    for key, time, tie, *values in sorted(lines, key=lambda line: line[:3]):
        records[key].append((time, values))
    found = []
    for key, rows in records.items():
        versions = []
        for time, values in rows:
            if not versions or versions[-1]["values"] != values:
                before = versions[-1]["values"] if versions else values
                changed = tuple(i for i, (old, new) in enumerate(zip(before, values, strict=True)) if old != new)
                versions.append({"from": time, "values": values, "changed": changed, "lines": 0})
            versions[-1]["lines"] += 1
        ends = [v["from"] for v in versions[1:]] + [None]
        found += [(key, i + 1, v["from"], end, v["changed"], v["lines"]) for i, (v, end) in enumerate(zip(versions, ends, strict=True))]
    return Counter(found)


def test_change_history_of_odd_feeds(spark, data_dir):
    history = change_history(spark, f"{data_dir}/odd").where("table in ('products', 'customers')").collect()
    for feed in ("product_feed", "customer_feed"):
        spec = retail.FEEDS[feed]
        fields = [(f.name, f.kind, f.nullable) for f in spec.contract.fields]
        lines = []
        for row in spark.read.parquet(f"{data_dir}/odd/{feed}.parquet").collect():
            record = check(row.line, fields)[2]
            if record:
                lines.append((str(record[spec.key]), row.landed_at, row.line_id, *record.values()))
        names = spec.contract.field_names
        found = [r for r in history if r.table == spec.table]
        assert plain_versions(lines) == Counter(
            (r.id, r.version, r.valid_from, r.valid_to, tuple(map(names.index, r.changed)), r.lines) for r in found
        )


def test_months_that_fail_or_are_empty_leave_the_earlier_version(spark, scratch_dir):
    pan = KETTLE.replace('"ProductId": 1', '"ProductId": 2')
    lines = [(KETTLE, "2026-01-05"), (KETTLE, "2026-01-06"), (KETTLE, "2026-03-01"), (pan, "2026-03-02"), ("{", "2026-04-01"), ("", "2026-05-01")]
    for feed in retail.FEEDS:
        landed(spark, lines if feed == "product_feed" else [("{}", "2026-02-01")]).write.parquet(f"{scratch_dir}/in/{feed}.parquet")
    rows = backfill(spark, f"{scratch_dir}/in", RUN_TS, f"{scratch_dir}/out").where("table = 'products'").drop("table")
    assert sorted(map(tuple, rows.collect())) == [
        ("2026-01", 2, 2, 0, 1, 0, "published", "2026-01"),
        ("2026-02", 0, 0, 0, 0, 0, "empty", "2026-01"),
        ("2026-03", 2, 2, 0, 2, 1, "failed", "2026-01"),
        ("2026-04", 1, 0, 1, 0, 0, "empty", "2026-01"),
        ("2026-05", 1, 0, 0, 0, 0, "empty", "2026-01"),
    ]
    assert [name for name, _, _ in snapshots.list_snapshots(spark, f"{scratch_dir}/out", "products")] == ["2026-01"]
    checks = snapshots.read_latest_snapshot(spark, f"{scratch_dir}/out/checks", "products")
    assert [(r.month, r.column) for r in checks.where("not success").collect()] == [("2026-03", "Name")]


def deliver(spark, folder, feeds):
    for feed, lines in feeds.items():
        spark.createDataFrame([(line,) for line in lines], "line string").repartition(2).write.text(f"{folder}/{feed}/2026-01-05")


def test_only_line_feeds_end_a_line(spark, scratch_dir):
    deliver(spark, scratch_dir, {"x": ["a\rb", "c\r"]})
    assert sorted(r.line for r in read_text_lines(spark, f"{scratch_dir}/x").collect()) == ["a\rb", "c\r"]
    assert read_text_lines(spark, f"{scratch_dir}/nothing").isEmpty()


def test_inner_objects_may_repeat_keys(spark):
    line = '{"a": {"x": 1, "x": 2}, "ProductId": 1, "b": [{"y": 1, "y": 1}]}'
    row = scan_lines(landed(spark, [line])).first()
    assert (row.status, row["keys"]) == ("object", ["a", "ProductId", "b"])


def test_quarantine_files_give_back_every_character(spark, scratch_dir):
    lines = ["", " x\t", 'a "b", \\c', "é\r", "\\", '"', "null", "a\r\nb"]
    rows = [("f", i, "" if i % 2 else "s,", None if i % 3 else i, line, ["p", "q"]) for i, line in enumerate(lines)]
    schema = "feed string, line_id long, source_file string, line_no long, line string, reasons array<string>"
    folder = snapshots.write_quarantine_csv(spark.createDataFrame(rows, schema), f"{scratch_dir}/csv")
    found = sorted(map(tuple, snapshots.read_quarantine_csv(spark, folder).collect()))
    assert found == [(*row[:5], "p;q") for row in rows]


def test_values_of_all_columns_are_counted_together(spark):
    nan = float("nan")
    rows = [(3, "b", 0.0, True), (3, "B", -0.0, None), (20, None, nan, True), (20, "b", None, False), (None, " b", 1e20, True)]
    table = spark.createDataFrame(rows, "n long, s string, x double, f boolean")
    columns = {r["column"]: r[1:] for r in profile_columns(table).collect()}
    assert columns == {
        "n": ("bigint", 1, 0.2, 2, 0.5, False),
        "s": ("string", 1, 0.2, 3, 0.75, False),
        "x": ("double", 2, 0.4, 2, 2 / 3, False),
        "f": ("boolean", 1, 0.2, 2, 0.5, False),
    }
    top = profile_top_values(table, k=2).orderBy("column", "rank").collect()
    assert [tuple(r)[:4] for r in top] == [
        ("f", 1, "true", 3), ("f", 2, "false", 1), ("n", 1, "3", 2), ("n", 2, "20", 2), ("s", 1, "b", 2), ("s", 2, " b", 1),
    ]
    assert profile_columns(table.limit(0)).where(F.col("distinct") > 0).isEmpty()
