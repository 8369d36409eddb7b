"""Lines and quantities at the edges of what the feeds can carry; all are made up."""

import time

from pyspark.sql import functions as F

from curatio.functions.json_text import clean_line, line_status, parse_object
from curatio.operators.features import grand_and_subset_total, group_totals
from curatio.sources.snapshots import write_quarantine_csv


def status(spark, lines):
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    clean = clean_line(F.col("line"))
    found = rows.select("i", clean.alias("clean"), line_status(clean, parse_object(clean)).alias("status"))
    return [(r.clean, r.status) for r in found.orderBy("i").collect()]


def test_text_after_the_object_is_malformed(spark):
    found = status(spark, ['{"a":1},{"b":2}]', '{"a":1},5] junk', '{"a":1} , \r', '{"a":1},,'])
    assert [s for _, s in found] == ["malformed", "malformed", "object", "malformed"]
    assert found[2][0] == '{"a":1}'


def test_long_runs_of_white_space_are_fast(spark):
    line = '{"a":"' + " " * 100_000 + 'x"},'
    status(spark, ["{}"])
    start = time.time()
    assert status(spark, [line]) == [(line[:-1], "object")]
    assert time.time() - start < 10


def test_totals_of_the_largest_integers(spark):
    top = 2**63 - 1
    totals = group_totals(spark.createDataFrame([("a", top), ("a", top), ("b", top)], "k string, v long"), ["k"], "v")
    assert {r.k: int(r.total) for r in totals.collect()} == {"a": 2 * top, "b": top}
    both = totals.select(grand_and_subset_total(totals, "total", "k", ["b"]).alias("t")).first().t
    assert (int(both.grand), int(both.subset)) == (3 * top, top)


def test_quarantined_lines_are_copied_unchanged(spark, scratch_dir):
    lines = [' {"a": "b, c"},\r', '\t"quoted"', "plain "]
    rejected = spark.createDataFrame([(x, ["one", "two"]) for x in lines], "line string, reasons array<string>")
    path = write_quarantine_csv(rejected, f"{scratch_dir}/rejected")
    options = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    assert sorted(r.line for r in spark.read.options(**options).csv(path).collect()) == sorted(lines)
