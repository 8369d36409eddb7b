"""Operators on small frames built here, checked against hand-worked values
or brute-force computations."""

import datetime as dt
import math
import os
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curatio.functions.dates import parse_order_date
from curatio.functions.numeric import ratio
from curatio.operators import profile as P
from curatio.operators.curate import curate_table, fill_nulls_by_type, round_floats
from curatio.operators.state import merge_latest
from curatio.plans import abt as abt_plan
from curatio.plans.retail import ABT_COLUMNS, COUNTRY_MEASURES
from curatio.sources import snapshots


def test_round_and_fill(spark):
    df = spark.createDataFrame(
        [(1, 0.125, True, "a"), (2, -0.125, None, None), (3, 1.005, False, "b"), (None, None, None, "c"), (5, float("nan"), True, "d")],
        "n bigint, x double, b boolean, s string",
    )
    out = {r["s"]: r for r in round_floats(fill_nulls_by_type(df)).collect() if r["s"]}
    assert out["a"]["x"] == 0.13
    assert out["c"]["x"] == 0.0 and out["c"]["n"] == 0 and out["c"]["b"] is False
    assert out["b"]["x"] == 1.0
    assert math.isnan(out["d"]["x"])
    neg = [r for r in round_floats(fill_nulls_by_type(df)).collect() if r["s"] is None][0]
    assert neg["x"] == -0.13 and neg["b"] is False


def test_curation_collapses_rows_made_equal(spark):
    df = spark.createDataFrame([(1, None), (1, 0.001)], "k bigint, x double")
    assert curate_table(df, "2027-01-01 00:00:00").count() == 1


def test_ratio_half_up(spark):
    rows = spark.createDataFrame([(1, 3), (2, 3), (-2, 3), (1, 2000000), (-1, 2000000), (5, 0), (5, None)], "n bigint, d bigint")
    got = [r[0] for r in rows.select(ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("0.333333"), Decimal("0.666667"), Decimal("-0.666667"), Decimal("0.000001"), Decimal("-0.000001"), None, None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-14", dt.date(2026, 3, 14)),
        (" 2026-03-14 10:22:31 ", dt.date(2026, 3, 14)),
        ("2026-03-14T10:22:31Z", dt.date(2026, 3, 14)),
        ("14/03/2026", None),
        ("", None),
        (None, None),
        ("2026-02-30", None),
        ("2026-03-14x", None),
    ],
)
def test_parse_order_date(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_order_date(F.col("t"))).first()[0]
    assert got == expected


def _retail_tables(spark):
    """Four sales of one 100 g product in three countries (hand-worked example)."""
    ts = dt.datetime(2027, 1, 1)
    sales = spark.createDataFrame(
        [(1, 10, 7, 1, ts), (2, 11, 7, 3, ts), (3, 12, 7, 6, ts), (4, 13, 7, 10, ts)],
        "SaleId bigint, OrderId bigint, ProductId bigint, Quantity bigint, CreatedTimeStamp timestamp_ntz",
    )
    products = spark.createDataFrame([(7, "Kettle", "DE", 100, ts)], "ProductId bigint, Name string, ManufacturedCountry string, WeightGrams bigint, CreatedTimeStamp timestamp_ntz")
    orders = spark.createDataFrame(
        [(10, 100, "d", ts), (11, 100, "d", ts), (12, 200, "d", ts), (13, 300, "d", ts)],
        "OrderId bigint, CustomerId bigint, Date string, CreatedTimeStamp timestamp_ntz",
    )
    customers = spark.createDataFrame(
        [(100, True, "n", "a", "c", "AA", "e", ts), (200, True, "n", "a", "c", "BB", "e", ts), (300, True, "n", "a", "c", "CC", "e", ts)],
        "CustomerId bigint, Active boolean, Name string, Address string, City string, Country string, Email string, CreatedTimeStamp timestamp_ntz",
    )
    measures = ", ".join(f"{m} double" for m in COUNTRY_MEASURES)
    countries = spark.createDataFrame(
        [
            ("AA", "USD", "A", "R", 1, *[1.0] * 17, ts),
            ("BB", "EUR", "B", "R", 1, *[1.0] * 17, ts),
            ("CC", "JPY", "C", "R", 1, *[1.0] * 17, ts),
        ],
        f"Country string, Currency string, Name string, Region string, Population bigint, {measures}, CreatedTimeStamp timestamp_ntz",
    )
    return sales, products, orders, customers, countries


def test_abt_hand_worked_features(spark):
    abt = abt_plan.analytics_base_table(*_retail_tables(spark))
    assert abt.columns == ABT_COLUMNS
    got = {
        r["SaleId"]: (
            str(r["CountryQuantityOverTotalQuantityPercentage"]),
            str(r["QuantityOverTotalCountryQuantityPercentage"]),
            str(r["QuantityOverMainCountriesQuantityPercentage"]),
            str(r["ProductWeightGramsPerSaleQuantity"]),
        )
        for r in abt.collect()
    }
    assert got == {
        1: ("0.200000", "0.250000", "0.100000", "100.000000"),
        2: ("0.200000", "0.750000", "0.300000", "33.333333"),
        3: ("0.300000", "1.000000", "0.600000", "16.666667"),
        4: ("0.500000", "1.000000", "1.000000", "10.000000"),
    }


def test_abt_orphans_and_repeated_country_names(spark):
    sales, products, orders, customers, countries = _retail_tables(spark)
    ts = dt.datetime(2027, 1, 1)
    extra = spark.createDataFrame([(5, 99, 8, 2, ts)], sales.schema)
    twin = countries.where("Country = 'BB'").withColumn("Country", F.lit("BX")).withColumn("Currency", F.lit("GBP"))
    twin_sale = spark.createDataFrame([(6, 14, 7, 4, ts)], sales.schema)
    twin_order = spark.createDataFrame([(14, 400, "d", ts)], orders.schema)
    twin_customer = spark.createDataFrame([(400, True, "n", "a", "c", "BX", "e", ts)], customers.schema)
    abt = abt_plan.analytics_base_table(
        sales.unionByName(extra).unionByName(twin_sale),
        products,
        orders.unionByName(twin_order),
        customers.unionByName(twin_customer),
        countries.unionByName(twin),
    )
    rows = abt.where("SaleId = 5").collect()
    assert len(rows) == 1 and rows[0]["CountryName"] is None and rows[0]["ProductName"] is None
    assert rows[0]["CountryQuantityOverTotalQuantityPercentage"] is None
    assert rows[0]["QuantityOverTotalCountryQuantityPercentage"] is None
    # Country name B has two currencies, so its sales pair with both totals.
    assert abt.where("SaleId = 3").count() == 2
    assert abt.where("SaleId = 6").count() == 2


def test_snapshots(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a")], "k bigint, v string")
    first = snapshots.write_snapshot(df, scratch_dir, "sales", "20270101T000000000000Z")
    with pytest.raises(FileExistsError):
        snapshots.write_snapshot(df, scratch_dir, "sales", "20270101T000000000000Z")
    newer = spark.createDataFrame([(2, "b")], "k bigint, v string")
    second = snapshots.write_snapshot(newer, scratch_dir, "sales", "20270102T000000000000Z")
    # An unfinished write: data without the completion marker.
    newer.write.parquet(os.path.join(scratch_dir, "sales", "snapshot=20270103T000000000000Z"))
    # A table whose name merely ends alike.
    snapshots.write_snapshot(newer, scratch_dir, "presales", "20270104T000000000000Z")
    assert snapshots.latest_snapshot(spark, scratch_dir, "sales").endswith(second.split("/")[-1])
    assert [tuple(r) for r in snapshots.read_latest_snapshot(spark, scratch_dir, "sales").collect()] == [(2, "b")]
    assert first != second
    with pytest.raises(snapshots.SnapshotNotFound):
        snapshots.read_latest_snapshot(spark, scratch_dir, "nothing")


def test_merge_latest_is_idempotent(spark):
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    batch = spark.createDataFrame([(1, "old", t1, 1), (1, "new", t2, 2), (2, "x", t1, 3)], "id bigint, v string, ts timestamp_ntz, lid bigint")
    state = merge_latest(None, batch, "id", ["ts", "lid"])
    again = merge_latest(state, batch, "id", ["ts", "lid"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state.collect()))
    assert {r["id"]: r["v"] for r in state.collect()} == {1: "new", 2: "x"}


def _numeric_frame(spark):
    rng = np.random.default_rng(7)
    values = [float(v) for v in rng.integers(0, 20, 300)] + [float("nan"), None, 3.0, 3.0]
    other = [float(v) for v in rng.normal(0, 1, 304)]
    return spark.createDataFrame(list(zip(values, other)), "a double, b double")


def _q(xs, p):
    xs = sorted(xs)
    h = (len(xs) - 1) * p
    f = math.floor(h)
    return xs[f] if h == f else xs[f] + (h - f) * (xs[f + 1] - xs[f])


def test_exact_quantiles_match_brute_force(spark):
    df = _numeric_frame(spark)
    got = {r["column"]: r for r in P.profile_quantiles(df).collect()}
    pdf = df.toPandas()
    for c in ["a", "b"]:
        xs = [x for x in pdf[c] if x is not None and not (isinstance(x, float) and math.isnan(x))]
        for name, p in P.QUANTILES:
            assert got[c][name] == pytest.approx(_q(xs, p), abs=1e-9)
        med = _q(xs, 0.5)
        assert got[c]["mad"] == pytest.approx(_q([abs(x - med) for x in xs], 0.5), abs=1e-9)


def test_histogram_and_spearman_match_brute_force(spark):
    df = _numeric_frame(spark)
    pdf = df.toPandas().dropna()
    hist = {(r["column"], r["bin"]): r["count"] for r in P.profile_histogram(df).collect()}
    xs = pdf["a"].to_numpy()
    lo, hi = xs.min(), xs.max()
    bins = np.minimum(np.floor((xs - lo) / (hi - lo) * 10).astype(int) + 1, 10)
    for b in range(1, 11):
        assert hist[("a", b)] == int((bins == b).sum())
    sp = P.spearman(df).first()
    expected = pd.Series(pdf["a"]).rank().corr(pd.Series(pdf["b"]).rank())
    assert sp["value"] == pytest.approx(expected, abs=1e-9)
    assert sp["n"] == len(pdf)


def test_missing_patterns_and_nullity_correlation(spark):
    rows = [
        (1, None, 1.0, "a"),
        (None, None, float("nan"), "b"),
        (3, 3, None, None),
        (4, 4, 4.0, "d"),
        (None, 5, 5.0, None),
    ]
    df = spark.createDataFrame(rows, "w bigint, x bigint, y double, z string")
    patterns = {tuple(r["missing_columns"]): r["rows"] for r in P.profile_missing(df).collect()}
    assert patterns == {("x",): 1, ("w", "x", "y"): 1, ("y", "z"): 1, ("w", "z"): 1}
    pdf = pd.DataFrame(
        {
            "w": [0, 1, 0, 0, 1],
            "x": [1, 1, 0, 0, 0],
            "y": [0, 1, 1, 0, 0],
            "z": [0, 0, 1, 0, 1],
        }
    )
    got = {(r["column_a"], r["column_b"]): r["value"] for r in P.profile_nullity_correlation(df).collect()}
    expected = pdf.corr()
    assert set(got) == {(a, b) for i, a in enumerate("wxyz") for b in "wxyz"[i + 1 :]}
    for (a, b), v in got.items():
        assert v == pytest.approx(expected.loc[a, b], abs=1e-12)


def test_read_text_lines_numbers_lines_per_file(spark, scratch_dir):
    from curatio.plans.feeds import parse_feed
    from curatio.sources.json_lines import read_text_lines

    a = os.path.join(scratch_dir, "drop-a.json")
    b = os.path.join(scratch_dir, "drop-b.json")
    with open(a, "w") as fh:
        fh.write('{"ProductId": 901,"Name": "Kettle","ManufacturedCountry": "DE","WeightGrams": 740 },\n')
        fh.write('{"ProductId": 902,"Name": "Whisk","ManufacturedCountry": "FR","WeightGrams": 60 }')
    with open(b, "w") as fh:
        fh.write("\n[1]\n")
    landed = read_text_lines(spark, scratch_dir)
    got = sorted((r["source_file"].split("/")[-1], r["line_no"], r["line"]) for r in landed.collect())
    assert [g[:2] for g in got] == [("drop-a.json", 1), ("drop-a.json", 2), ("drop-b.json", 1), ("drop-b.json", 2)]
    parsed = {r["line"]: (r["status"], r["valid"]) for r in parse_feed(landed, "product_feed").collect()}
    assert parsed["[1]"] == ("malformed", False)
    assert parsed[""] == ("blank", False)
    assert all(v == ("object", True) for k, v in parsed.items() if k.startswith("{"))
    assert read_text_lines(spark, os.path.join(scratch_dir, "absent")).count() == 0


def test_spearman_shared_rows_path(spark):
    rng = np.random.default_rng(11)
    a = rng.integers(0, 15, 200).astype(float)
    b = a * 0.5 + rng.normal(0, 2, 200)
    c = rng.integers(0, 3, 200).astype(float)
    df = spark.createDataFrame([tuple(map(float, t)) for t in zip(a, b, c)], "a double, b double, c double")
    got = {(r["column_a"], r["column_b"]): r["value"] for r in P.spearman(df).collect()}
    pdf = pd.DataFrame({"a": a, "b": b, "c": c}).rank()
    for (x, y), v in got.items():
        assert v == pytest.approx(pdf[x].corr(pdf[y]), abs=1e-9)
    assert len(got) == 3


def test_numeric_moments_match_brute_force(spark):
    df = _numeric_frame(spark)
    got = {r["column"]: r for r in P.profile_numeric(df).collect()}
    pdf = df.toPandas()
    for c in ["a", "b"]:
        xs = pd.Series([x for x in pdf[c] if x is not None and not math.isnan(x)], dtype=float)
        assert got[c]["n"] == len(xs)
        assert got[c]["mean"] == pytest.approx(xs.mean(), rel=1e-9)
        assert got[c]["variance"] == pytest.approx(xs.var(ddof=1), rel=1e-9)
        assert got[c]["skewness"] == pytest.approx(xs.skew(), rel=1e-6)
        assert got[c]["kurtosis"] == pytest.approx(xs.kurt(), rel=1e-6)
        assert got[c]["zeros"] == int((xs == 0).sum())
        assert got[c]["negatives"] == int((xs < 0).sum())


def test_spearman_join_path_for_many_values(spark, monkeypatch):
    monkeypatch.setattr(P, "MAP_LOOKUP_MAX_VALUES", 5)
    rng = np.random.default_rng(5)
    a = rng.integers(0, 40, 150).astype(float)
    b = -a + rng.normal(0, 5, 150)
    c = rng.integers(0, 3, 150).astype(float)
    df = spark.createDataFrame([tuple(map(float, t)) for t in zip(a, b, c)], "a double, b double, c double")
    got = {(r["column_a"], r["column_b"]): r["value"] for r in P.spearman(df).collect()}
    pdf = pd.DataFrame({"a": a, "b": b, "c": c}).rank()
    for (x, y), v in got.items():
        assert v == pytest.approx(pdf[x].corr(pdf[y]), abs=1e-9)


def test_weekday_mean_forecast_matches_brute_force(spark):
    from curatio.plans.forecast import weekday_mean_forecast

    start = dt.date(2026, 1, 1)
    rows = []
    for d in range(70):
        day = start + dt.timedelta(days=d)
        if d % 9 == 4:
            continue  # a day without sales counts as zero
        rows.append(("A", day, (day.weekday() + 1) * 10 + d % 3))
        if d % 2 == 0:
            rows.append(("B", day, 5))
    rows.append((None, start, 100))
    series = spark.createDataFrame(rows, "k string, d date, v bigint")
    got = {(r["k"], r["forecast_date"]): r["forecast"] for r in weekday_mean_forecast(series, "k", "d", "v", 14, 4).collect()}
    pdf = pd.DataFrame([r for r in rows if r[0] is not None], columns=["k", "d", "v"])
    end = pdf["d"].max()
    window = pdf[pdf["d"] > end - dt.timedelta(days=28)]
    assert len(got) == 2 * 14
    for (k, day), value in got.items():
        same = window[(window["k"] == k) & (window["d"].map(lambda x: x.weekday()) == day.weekday())]
        assert value == pytest.approx(same["v"].sum() / 4.0)
        assert end < day <= end + dt.timedelta(days=14)


def test_cramers_v_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    a = [str(x) for x in rng.integers(0, 4, 120)]
    b = [("y" if int(x) % 2 else "n") if i % 3 else str(int(x) % 3) for i, x in enumerate(a)]
    c = [bool(x) for x in rng.integers(0, 2, 120)]
    rows = list(zip(a, b, c)) + [(None, "n", True), ("1", None, False)]
    df = spark.createDataFrame(rows, "a string, b string, c boolean")
    got = {(r["column_a"], r["column_b"]): (r["n"], r["value"]) for r in P.cramers_v(df).collect()}
    pdf = pd.DataFrame(rows, columns=["a", "b", "c"])
    for x, y in [("a", "b"), ("a", "c"), ("b", "c")]:
        sub = pdf[[x, y]].dropna()
        table = pd.crosstab(sub[x].astype(str), sub[y].astype(str)).to_numpy(dtype=float)
        n = table.sum()
        expected = np.outer(table.sum(1), table.sum(0)) / n
        chi2 = ((table - expected) ** 2 / expected).sum()
        v = math.sqrt(chi2 / (n * (min(table.shape) - 1)))
        assert got[(x, y)][0] == len(sub)
        assert got[(x, y)][1] == pytest.approx(v, abs=1e-9)


def test_orphans_and_duplicate_keys_match_brute_force(spark, data_dir):
    from curatio.plans import reports

    tables = reports.curated_tables(spark, os.path.join(data_dir, "odd"), "2027-01-01 00:00:00")
    pd_tables = {k: v.toPandas() for k, v in tables.items()}
    products = set(pd_tables["products"]["ProductId"])
    countries = set(pd_tables["countries"]["Country"])
    cust_country = pd_tables["customers"].groupby("CustomerId")["Country"].apply(set).to_dict()
    order_customers = pd_tables["orders"].groupby("OrderId")["CustomerId"].apply(set).to_dict()
    expected = {}
    for s in pd_tables["sales"].itertuples():
        missing = []
        if s.ProductId not in products:
            missing.append("product")
        if s.OrderId not in order_customers:
            missing.append("order")
        else:
            found = [c for c in order_customers[s.OrderId] if c in cust_country]
            if not found:
                missing.append("customer")
            elif not any(cc in countries for c in found for cc in cust_country[c]):
                missing.append("country")
        if missing:
            expected[(s.SaleId, s.OrderId, s.ProductId, s.Quantity)] = missing
    got = {
        (r["SaleId"], r["OrderId"], r["ProductId"], r["Quantity"]): list(r["missing"])
        for r in reports.orphan_sales(tables).collect()
    }
    assert got == expected and got

    dup = {(r["table"], r["column"], r["value"]): r["rows"] for r in reports.duplicate_key_report(tables).collect()}
    keys = [("sales", "SaleId"), ("orders", "OrderId"), ("customers", "CustomerId"), ("products", "ProductId"),
            ("products", "Name"), ("countries", "Country")]
    brute = {}
    for table, column in keys:
        counts = pd_tables[table][column].dropna().astype(str).value_counts()
        for value, n in counts[counts > 1].items():
            brute[(table, column, value)] = int(n)
    assert dup == brute


def test_arrival_reports_match_brute_force(spark, data_dir):
    from curatio.plans import arrivals
    from curatio.plans.feeds import parse_feed, read_feed

    root = os.path.join(data_dir, "odd")
    sales = parse_feed(read_feed(spark, root, "sale_feed"), "sale_feed")
    orders = parse_feed(read_feed(spark, root, "order_feed"), "order_feed")
    vs = sales.where("valid").select("record.SaleId", "record.OrderId", "landed_at").toPandas()
    vo = orders.where("valid").select("line_id", "record.OrderId", "record.Date", "landed_at").toPandas()

    first_sale = vs.groupby(["SaleId", "OrderId"])["landed_at"].min()
    first_order = vo.groupby("OrderId")["landed_at"].min().to_dict()
    expected = {}
    for (sale, order), landed in first_sale.items():
        o = first_order.get(order)
        if o is None or o > landed:
            expected[(sale, order)] = None if o is None else int((o - landed) // pd.Timedelta(hours=1))
    got = {(r["SaleId"], r["OrderId"]): r["wait_hours"] for r in arrivals.sales_awaiting_order(sales, orders).collect()}
    assert got == expected

    def order_date(text):
        t = (text or "").strip()
        head, rest = t[:10], t[10:11]
        if len(head) == 10 and head[4] == "-" and head[7] == "-" and (len(t) == 10 or rest in (" ", "T")):
            try:
                return dt.date.fromisoformat(head)
            except ValueError:
                return None
        return None

    late = {}
    for r in vo.itertuples():
        d = order_date(r.Date)
        if d is not None and (r.landed_at.date() - d).days > 7:
            late[r.line_id] = (d, (r.landed_at.date() - d).days)
    got_late = {r["line_id"]: (r["order_date"], r["lag_days"]) for r in arrivals.late_order_lines(orders).collect()}
    assert got_late == late and late


def test_latest_customer_state_matches_brute_force(spark, data_dir):
    from curatio.operators.state import latest_by_key
    from curatio.plans.feeds import parse_feed, read_feed

    parsed = parse_feed(read_feed(spark, os.path.join(data_dir, "odd"), "customer_feed"), "customer_feed")
    versions = parsed.where("valid").select("record.*", "landed_at", "line_id")
    pdf = versions.toPandas().sort_values(["CustomerId", "landed_at", "line_id"])
    expected = {r.CustomerId: (r.Address, r.Active, r.landed_at) for r in pdf.groupby("CustomerId").tail(1).itertuples()}
    got = {
        r["CustomerId"]: (r["Address"], r["Active"], r["landed_at"])
        for r in latest_by_key(versions, "CustomerId", ["landed_at", "line_id"]).collect()
    }
    assert got == expected and len(got) > 0
