"""Whole rows that occur more than once."""

from curatio.operators.profile import profile_duplicates, profile_overview, repeated_rows


def test_repeated_rows_are_counted_among_rows_with_equal_hashes(spark):
    rows = [(1, None, 0.0), (1, None, -0.0), (None, 1, 0.0), (2, 2, 5.0), (2, 2, 5.0), (2, 2, 5.0), (3, 3, None)]
    df = spark.createDataFrame(rows, "a int, b int, c double")
    assert sorted(r["copies"] for r in repeated_rows(df).collect()) == [2, 3]
    assert [r["copies"] for r in profile_duplicates(df, 1).collect()] == [3]
    assert profile_overview(df).first()["duplicate_rows"] == 3
