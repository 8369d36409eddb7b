"""As-of joins, daily series and drift against plain Python."""

import datetime as dt
import random
from collections import Counter

import pytest
from line_model import check
from pyspark.sql import functions as F

from curatio.functions.dates import parse_sale_day
from curatio.operators.drift import distribution_drift
from curatio.plans import retail


def records(spark, data_dir, feed):
    """(landed_at, line_id, record) of the valid lines of a feed, in order of landing."""
    fields = [(f.name, f.kind, f.nullable) for f in retail.FEEDS[feed].contract.fields]
    lines = spark.read.parquet(f"{data_dir}/odd/{feed}.parquet").collect()
    found = [(row.landed_at, row.line_id, check(row.line, fields)[2]) for row in lines]
    return sorted((x for x in found if x[2]), key=lambda x: x[:2])


@pytest.mark.parametrize(
    ("text", "day"),
    [
        (" 2026-03-14 ", dt.date(2026, 3, 14)),
        ("2026-03-14Tx", dt.date(2026, 3, 14)),
        ("14/03/2026", dt.date(2026, 3, 14)),
        ("14/03/2026 10:00", None),
        ("31/02/2026", None),
        ("2026-3-14", None),
        ("", None),
        (None, None),
    ],
)
def test_days_of_sales(spark, text, day):
    assert spark.range(1).select(parse_sale_day(F.lit(text).cast("string"))).first()[0] == day


def sale_day(text):
    text = text.strip()
    for form, part in (("%Y-%m-%d", text[:10] if text[10:11] in ("", " ", "T") else ""), ("%d/%m/%Y", text)):
        if len(part) == 10:
            try:
                return dt.datetime.strptime(part, form).date()
            except ValueError:
                pass
    return None


def plain_drift(here, before, measured):
    """Drift between two lists of values."""
    now, then = Counter(here), Counter(before)
    gaps = [now[x] / len(here) - then[x] / len(before) for x in sorted(now | then, key=lambda x: (x is not None, x))]
    return max(abs(sum(gaps[: i + 1])) for i in range(len(gaps))) if measured else sum(map(abs, gaps)) / 2


def test_drift_between_periods(spark):
    draw = random.Random(8)
    rows = [(m, draw.choice(["a", "b", None, "c" * m]), draw.choice([None, draw.gauss(m, 2)])) for m in (1, 2, 5) for _ in range(90 * m)]
    rows += [(6, name, x) for m, name, x in rows if m == 5] * 2  # the same shares
    table = spark.createDataFrame(rows, "m int, name string, x double")
    found = {(r.m, r["column"]): (r.previous, r.drift) for r in distribution_drift(table, "m", ["name"], ["x"]).collect()}
    assert set(found) == {(m, c) for m in (2, 5, 6) for c in ("name", "x")} and found[6, "name"] == found[6, "x"] == (5, 0)
    for (m, column), (previous, drift) in found.items():
        at = 1 if column == "name" else 2
        assert drift == pytest.approx(plain_drift(*[[r[at] for r in rows if r[0] == p] for p in (m, previous)], column == "x"), abs=1e-12)
    assert distribution_drift(table.limit(0), "m", ["name"], ["x"]).isEmpty()
