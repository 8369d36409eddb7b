"""Reports on landed lines parse each feed once."""

from curatio.plans.feeds import ALL_FEEDS, quarantine_summary, split_valid_quarantine
from curatio.sources.json_lines import LANDED_SCHEMA


def _landing(spark, folder):
    """Five landed feeds with made-up lines: two equal sales, a broken one and a blank one."""
    sale = '{"SaleId": 1, "OrderId": 2, "ProductId": 3, "Quantity": 4}'
    rows = [(i, "made_up.json", i, line, None) for i, line in enumerate([sale, sale, "{broken", " "])]
    for feed in ALL_FEEDS:
        spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(f"{folder}/{feed}.parquet")
    return folder


def _reads(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")


def test_feed_reports_parse_each_feed_once(spark, scratch_dir):
    landing = _landing(spark, f"{scratch_dir}/landing")
    counts = split_valid_quarantine(spark, landing, "2027-01-01 00:00:00")
    summary = quarantine_summary(spark, landing)
    assert (_reads(counts), _reads(summary)) == (5, 5)
    assert tuple(counts.where("feed = 'sale_feed'").first()) == ("sale_feed", 4, 1, 2, 1, 1, 1)
    assert [tuple(r) for r in summary.where("feed = 'sale_feed'").collect()] == [("sale_feed", "malformed", 1, 1 / 3)]
