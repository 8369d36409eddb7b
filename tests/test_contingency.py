"""Association of text columns with many values."""

import numpy as np
import pandas as pd
import pytest

from curatio.operators import profile as P


def test_cramers_v_of_columns_with_many_values_stores_no_table_of_pairs(spark, monkeypatch):
    def unexpected(table):
        raise AssertionError("a table with a row for nearly every row of the input was stored")

    monkeypatch.setattr(P, "materialize", unexpected)
    monkeypatch.setattr(P, "MAP_LOOKUP_MAX_VALUES", 10)
    rng = np.random.default_rng(8)
    rows = [
        (f"n{x}" if x % 7 else None, f"m{x % 40}", "ab"[y], bool(z))
        for x, y, z in zip(rng.integers(0, 60, 300), rng.integers(0, 2, 300), rng.integers(0, 2, 300))
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d boolean")
    got = {(r["column_a"], r["column_b"]): (r["n"], r["value"]) for r in P.cramers_v(df).collect()}
    pdf = pd.DataFrame(rows, columns=list("abcd"))
    assert len(got) == 6
    for (x, y), (n, value) in got.items():
        both = pdf[[x, y]].dropna()
        table = pd.crosstab(both[x], both[y]).to_numpy(dtype=float)
        expected = np.outer(table.sum(1), table.sum(0)) / len(both)
        chi2 = ((table - expected) ** 2 / expected).sum()
        assert n == len(both)
        assert value == pytest.approx((chi2 / (n * (min(table.shape) - 1))) ** 0.5, abs=1e-9)


def test_alerts_compute_the_tables_that_they_read_several_times_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = [("a", "bigint", 0, 0.0, 1, 0.2, False), ("b", "string", 4, 0.8, 1, 1.0, True)]
    schema = "column string, type string, missing bigint, missing_share double, distinct bigint, distinct_share double, is_unique boolean"
    columns = spark.createDataFrame(rows, schema).mapInPandas(counted, schema)
    numeric = spark.createDataFrame([("a", 5, 5, None)], "column string, n bigint, zeros bigint, skewness double")
    top = spark.createDataFrame([("a", 1, 1.0)], "column string, rank int, share double")
    correlations = spark.createDataFrame([], P.CORRELATIONS)
    alerts = {(r["column"], r["alert"]) for r in P.profile_alerts(columns, numeric, top, correlations).collect()}
    assert alerts == {("a", "constant"), ("b", "constant"), ("b", "unique"), ("b", "missing"), ("a", "zeros"), ("a", "imbalanced")}
    assert read.value == len(rows)
