"""The demand backtest on a made-up series."""

import datetime as dt

from curatio.plans.forecast import backtest

SERIES = "CountryName string, order_date date, quantity long"
END = dt.date(2026, 6, 30)


def series(spark, changed=0):
    """Steady sales with one bulk order, rare sales, and a country that only sells in the last four weeks."""
    days = [END - dt.timedelta(i) for i in range(120)]
    rows = [("steady", d, 10 + d.weekday() + (changed if i < 28 else 0)) for i, d in enumerate(days)]
    rows[40] = ("steady", days[40], 5000)
    rows += [("rare", days[50], 6), ("rare", days[90], 4), ("new", days[3], 9), (None, days[60], 1), ("steady", None, 7)]
    return spark.createDataFrame([*rows, ("steady", END + dt.timedelta(9), 1)], SERIES)


def test_forecasts_come_from_history_alone(spark):
    rows = backtest(series(spark), END).collect()
    assert sorted((r.CountryName, r.date) for r in rows) == [(c, END - dt.timedelta(27 - i)) for c in ("rare", "steady") for i in range(28)]
    steady = [r for r in rows if r.CountryName == "steady"]
    assert all(r.actual == r.baseline == r.forecast == 10 + r.date.weekday() for r in steady)
    assert all(r.actual == r.baseline == 0 and 0 < r.forecast < 0.2 for r in rows if r.CountryName == "rare")
    later = {(r.CountryName, r.date): r for r in backtest(series(spark, changed=3), END).collect()}
    assert all((r.baseline, r.forecast) == later[r.CountryName, r.date][3:] for r in rows)
    assert backtest(series(spark).limit(0), END).isEmpty()
