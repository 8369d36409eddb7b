"""Table profiles as long-format metric DataFrames.

Every metric is a distributed aggregate: per-column statistics are fused into
one wide aggregate and reshaped with ``inline``; value counts use partial
aggregation; top-k lists use Spark's bounded top-k (``orderBy().limit(k)``
per column, merged per partition); exact quantiles and ranks use
:func:`ranked_value_counts`, which range-partitions distinct values and
stitches per-partition offsets, so no column is ever gathered in one task.

Numeric columns are the integer, floating and decimal ones, taken as
doubles; NaN counts as missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curatio.sources.checkpoints import materialize

NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)
FLOATING = (T.DoubleType, T.FloatType)
CORRELATIONS = "column_a string, column_b string, method string, n bigint, value double"
QUANTILES = [("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def boolean_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)]


def missing(df: DataFrame, column: str) -> Column:
    """Null, or NaN in a floating-point column."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_double(df: DataFrame, column: str) -> Column:
    """The column as double, null where missing."""
    return F.when(~missing(df, column), F.col(column).cast("double"))


def _long_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value) for every non-missing numeric cell."""
    cells = F.array(*[F.struct(F.lit(c).alias("column"), as_double(df, c).alias("value")) for c in columns])
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def _wide_to_long(row: DataFrame, structs: list[Column]) -> DataFrame:
    return row.select(F.inline(F.array(*structs)))


def _ranked_top(top: DataFrame, order: list[Column], fields: list[str]) -> DataFrame:
    """Number the rows of a small top-k frame 1..k in ``order``.

    The at most k rows are gathered into one sorted array (bounded by k) and
    exploded with their positions, so no window over a single partition is
    needed.
    """
    keyed = top.select(F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], *fields).alias("_e"))
    ordered = keyed.agg(F.sort_array(F.collect_list("_e")).alias("_all"))
    return ordered.select(F.posexplode("_all").alias("_pos", "_e")).select(
        (F.col("_pos") + 1).cast("int").alias("rank"), *[F.col("_e")[f].alias(f) for f in fields]
    )


# ---------------------------------------------------------------- overview


def repeated_rows(df: DataFrame) -> DataFrame:
    """Each row that occurs at least twice, once, with its number of ``copies``.

    Only rows that share a hash with another are compared as a whole, so a table of
    few repeats is never shuffled in full.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    shared = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    candidates = hashed.join(shared, "_hash", "left_semi").drop("_hash")
    return candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def profile_overview(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells and share, duplicate rows, columns per type."""
    cols = df.columns
    missing_cells = reduce(lambda a, b: a + b, [F.count_if(missing(df, c)) for c in cols])
    duplicate_rows = repeated_rows(df).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).scalar()
    n = F.count(F.lit(1))
    base = df.agg(n.alias("rows"), missing_cells.alias("missing_cells"))
    return base.select(
        F.col("rows").cast("bigint"),
        F.lit(len(cols)).cast("bigint").alias("columns"),
        F.col("missing_cells").cast("bigint"),
        F.try_divide(F.col("missing_cells").cast("double"), F.col("rows") * F.lit(float(len(cols)))).alias(
            "missing_share"
        ),
        duplicate_rows.cast("bigint").alias("duplicate_rows"),
        F.lit(len(numeric_columns(df))).cast("bigint").alias("numeric_columns"),
        F.lit(len(string_columns(df))).cast("bigint").alias("string_columns"),
        F.lit(len(boolean_columns(df))).cast("bigint").alias("boolean_columns"),
    )


def cell_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column, value, cnt``: how often each column holds each value, as text; null stands for missing.

    One pass and one shuffle serve all columns, and frequent values are counted
    before the shuffle. Counts of several tables can be added up.
    """
    # Adding 0.0 turns -0.0, which equals it, into the same text.
    exact = lambda c: F.col(c) + F.lit(0.0) if isinstance(df.schema[c].dataType, FLOATING) else F.col(c)
    cells = [
        F.struct(F.lit(c).alias("column"), F.when(~missing(df, c), exact(c)).cast("string").alias("value"))
        for c in columns or df.columns
    ]
    return value_counts(df.select(F.inline(F.array(*cells))))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: SQL type, missing and distinct counts and shares, uniqueness."""
    counts = cell_counts(df).groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("cnt"))), F.lit(0)).alias("present"),
        F.count("value").alias("distinct"),
    )
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column string, type string"
    )
    missing_cells, present, distinct = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("missing", "present", "distinct"))
    return types.join(counts, "column", "left").select(
        "column",
        "type",
        missing_cells.alias("missing"),
        F.try_divide(missing_cells.cast("double"), (missing_cells + present).cast("double")).alias("missing_share"),
        distinct.alias("distinct"),
        F.try_divide(distinct.cast("double"), present.cast("double")).alias("distinct_share"),
        ((distinct == present) & (distinct > 0)).alias("is_unique"),
    )


# ---------------------------------------------------------------- numeric


def profile_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Moments and counts per numeric column, in one pass.

    Cells are reshaped to (column, value) and aggregated per column: a
    handful of aggregate functions over a small grouping key compile to far
    less code than one row holding every column's statistics.
    """
    columns = list(columns or numeric_columns(df))
    cells = _long_numeric(df, columns)
    x = F.col("value")
    stats = cells.groupBy("column").agg(
        F.count(x).alias("n"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.sum(x).alias("sum"),
        F.avg(x).alias("mean"),
        F.var_samp(x).alias("var"),
        F.var_pop(x).alias("m2"),
        F.skewness(x).alias("g1"),
        F.kurtosis(x).alias("g2"),
        F.count_if(x == 0).alias("zeros"),
        F.count_if(x < 0).alias("negatives"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    var = F.col("var")
    std = F.sqrt(var)
    mean = F.col("mean")
    flat = F.col("m2") == 0
    skew = F.when((n > 2) & ~flat, F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when((n > 3) & ~flat, ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    return names.join(stats, "column", "left").select(
        "column",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "min",
        "max",
        "sum",
        mean.alias("mean"),
        F.when(n > 1, var).alias("variance"),
        F.when(n > 1, std).alias("stddev"),
        F.when((n > 1) & (mean != 0), std / mean).alias("cv"),
        skew.alias("skewness"),
        kurt.alias("kurtosis"),
        F.coalesce(F.col("zeros"), F.lit(0)).cast("bigint").alias("zeros"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
    )


# ---------------------------------------------------------------- exact ranks


def value_counts(values: DataFrame) -> DataFrame:
    """(column, value, cnt) from (column, value) cells, with partial aggregation."""
    return values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("cnt"))


def ranked_value_counts(counts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct (column, value) with their count and rank interval.

    ``counts`` holds (column, value, cnt) with one row per distinct value
    (see :func:`value_counts`). Returns (column, value, cnt, start, end)
    where rows of the column sorted by value occupy positions
    ``[start, end)`` (0-based). Distinct values are range-partitioned,
    ranked inside each partition, and shifted by the counts of earlier
    partitions, which form a table of partitions x columns rows.
    """
    spark = counts.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = counts.repartitionByRange(parts, "column", "value").withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part").orderBy("column", "value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.withColumn("_local_end", F.sum("cnt").over(local))
    per_part = ranked.groupBy("_part", "column").agg(F.sum("cnt").alias("_part_rows"))
    before = Window.partitionBy("column").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_part_rows").over(before), F.lit(0))).drop("_part_rows")
    local_first = Window.partitionBy("_part", "column")
    joined = ranked.join(F.broadcast(offsets), ["_part", "column"]).withColumn(
        "_col_local_start", F.min(F.col("_local_end") - F.col("cnt")).over(local_first)
    )
    end = F.col("_offset") + F.col("_local_end") - F.col("_col_local_start")
    return joined.select(
        "column", "value", "cnt", (end - F.col("cnt")).alias("start"), end.alias("end")
    )


def values_at_positions(ranked: DataFrame, positions: DataFrame) -> DataFrame:
    """Value at each (column, pos) of ``positions`` (0-based, within range)."""
    wanted = positions.select(F.col("column").alias("_want_column"), F.col("pos").alias("_want_pos"))
    cond = (
        (F.col("column") == F.col("_want_column"))
        & (F.col("start") <= F.col("_want_pos"))
        & (F.col("_want_pos") < F.col("end"))
    )
    return ranked.join(F.broadcast(wanted), cond).select(
        F.col("_want_column").alias("column"), F.col("_want_pos").alias("pos"), "value"
    )


def _quantile_frame(counts: DataFrame, probs: list[tuple[str, float]]) -> DataFrame:
    """q(p) per column and name with linear interpolation between ranks."""
    sizes = counts.groupBy("column").agg(F.sum("cnt").alias("n"))
    targets = sizes.select(
        "column",
        "n",
        F.inline(F.array(*[F.struct(F.lit(name).alias("q"), F.lit(p).alias("p")) for name, p in probs])),
    ).withColumn("h", (F.col("n") - 1) * F.col("p"))
    targets = targets.withColumn("f", F.floor("h").cast("bigint")).withColumn(
        "f1", F.least(F.col("f") + 1, F.col("n") - 1)
    )
    positions = targets.select("column", F.col("f").alias("pos")).unionByName(
        targets.select("column", F.col("f1").alias("pos"))
    ).distinct()
    found = values_at_positions(ranked_value_counts(counts), positions)
    lo = found.select("column", F.col("pos").alias("f"), F.col("value").alias("xf"))
    hi = found.select("column", F.col("pos").alias("f1"), F.col("value").alias("xf1"))
    t = targets.join(lo, ["column", "f"]).join(hi, ["column", "f1"])
    value = F.when(F.col("h") == F.col("f"), F.col("xf")).otherwise(
        F.col("xf") + (F.col("h") - F.col("f")) * (F.col("xf1") - F.col("xf"))
    )
    return t.select("column", "q", value.alias("value"))


def profile_quantiles(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact p05..p95, range, IQR and median absolute deviation per numeric column.

    Cells are counted once per distinct (column, value) and that table is
    checkpointed; quantiles, the range and the deviations from the median
    are all computed from it.
    """
    columns = list(columns or numeric_columns(df))
    counts = materialize(value_counts(_long_numeric(df, columns)))
    q = _quantile_frame(counts, QUANTILES)
    wide = q.groupBy("column").pivot("q", [name for name, _ in QUANTILES]).agg(F.first("value"))
    medians = wide.select("column", F.col("p50").alias("_median"))
    deviations = (
        counts.join(F.broadcast(medians), "column")
        .select("column", F.abs(F.col("value") - F.col("_median")).alias("value"), "cnt")
        .groupBy("column", "value")
        .agg(F.sum("cnt").alias("cnt"))
    )
    mad = _quantile_frame(deviations, [("mad", 0.5)]).select("column", F.col("value").alias("mad"))
    extremes = counts.groupBy("column").agg((F.max("value") - F.min("value")).alias("range"))
    out = wide.join(extremes, "column").join(mad, "column")
    return out.select(
        "column",
        *[F.col(name) for name, _ in QUANTILES],
        "range",
        (F.col("p75") - F.col("p25")).alias("iqr"),
        "mad",
    )


def profile_quantiles_approx(df: DataFrame, accuracy: int = 1000, columns: Sequence[str] | None = None) -> DataFrame:
    """Approximate p05..p95 per numeric column (rank error about 1/accuracy)."""
    columns = list(columns or numeric_columns(df))
    probs = [p for _, p in QUANTILES]
    aggs = [F.percentile_approx(as_double(df, c), probs, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]
    aggs += [F.count(as_double(df, c)).alias(f"n{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("_n"),
            *[F.col(f"q{i}")[j].alias(name) for j, (name, _) in enumerate(QUANTILES)],
        )
        for i, c in enumerate(columns)
    ]
    return _wide_to_long(row, structs).where(F.col("_n") > 0).drop("_n")


# ---------------------------------------------------------------- histogram


def _bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    raw = F.floor((value - lo) / (hi - lo) * F.lit(float(bins))).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins)))


def profile_histogram(df: DataFrame, bins: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """Equal-width bins per numeric column, empty bins included."""
    columns = list(columns or numeric_columns(df))
    cells = _long_numeric(df, columns)
    stats = cells.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    counts = (
        cells.join(F.broadcast(stats), "column")
        .select("column", _bin(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
        .groupBy("column", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = stats.select(
        "column",
        "lo",
        "hi",
        F.explode(F.when(F.col("lo") == F.col("hi"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias(
            "bin"
        ),
    )
    width = F.col("hi") - F.col("lo")
    lower = F.col("lo") + width * (F.col("bin") - 1) / F.lit(float(bins))
    upper = F.col("lo") + width * F.col("bin") / F.lit(float(bins))
    return grid.join(counts, ["column", "bin"], "left").select(
        "column",
        F.col("bin").cast("int"),
        F.when(width == 0, F.col("lo")).otherwise(lower).alias("lower"),
        F.when(width == 0, F.col("hi")).otherwise(upper).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def profile_interactions(
    df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 10
) -> DataFrame:
    """Two-dimensional bin counts for chosen numeric column pairs."""
    frames = []
    for x, y in pairs:
        both = df.select(as_double(df, x).alias("x"), as_double(df, y).alias("y")).where(
            F.col("x").isNotNull() & F.col("y").isNotNull()
        )
        stats = both.agg(
            F.struct(F.min("x").alias("xlo"), F.max("x").alias("xhi"), F.min("y").alias("ylo"), F.max("y").alias("yhi"))
        ).scalar()
        cells = both.select(
            _bin(F.col("x"), stats["xlo"], stats["xhi"], bins).alias("bin_x"),
            _bin(F.col("y"), stats["ylo"], stats["yhi"], bins).alias("bin_y"),
        )
        frames.append(
            cells.groupBy("bin_x", "bin_y")
            .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            .select(F.lit(x).alias("column_x"), F.lit(y).alias("column_y"), "bin_x", "bin_y", "count")
        )
    return _union(frames)


# ---------------------------------------------------------------- values


def value_text(df: DataFrame, column: str) -> Column:
    """A value as text: integers plain, decimals at their scale, booleans true/false."""
    return F.col(column).cast("string")


def profile_top_values(df: DataFrame, k: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """The k commonest non-null values per column, ties by ascending value.

    Doubles are left out by default. All columns are counted together, and each
    task keeps only the k best of a column before they are compared.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if not isinstance(f.dataType, FLOATING)]
    numbers = [c for c in numeric_columns(df) if c in columns]
    total = df.agg(F.count(F.lit(1))).scalar()
    by_value = F.when(F.col("column").isin(*numbers), F.col("value").try_cast("decimal(38,6)"))
    order = Window.partitionBy("column").orderBy(F.desc("cnt"), by_value, "value")
    ranked = cell_counts(df, columns).where(F.col("value").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "column",
        F.col("rank").cast("int"),
        "value",
        F.col("cnt").cast("bigint").alias("count"),
        (F.col("cnt") / total.cast("double")).alias("share"),
    )


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def profile_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Lengths, blanks, padding and non-ASCII counts per string column."""
    columns = list(columns or string_columns(df))
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c)
        length = F.length(col)
        aggs += [
            F.count(col).alias(f"v{i}"),
            F.min(length).alias(f"mn{i}"),
            F.avg(length).alias(f"avg{i}"),
            F.max(length).alias(f"mx{i}"),
            F.count_if(_strip(col) == "").alias(f"b{i}"),
            F.count_if(_strip(col) != col).alias(f"p{i}"),
            F.count_if(col.rlike(r"[^\x00-\x7F]")).alias(f"na{i}"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"v{i}").cast("bigint").alias("values"),
            F.col(f"mn{i}").cast("bigint").alias("min_length"),
            F.col(f"avg{i}").cast("double").alias("mean_length"),
            F.col(f"mx{i}").cast("bigint").alias("max_length"),
            F.col(f"b{i}").cast("bigint").alias("blank"),
            F.col(f"p{i}").cast("bigint").alias("padded"),
            F.col(f"na{i}").cast("bigint").alias("non_ascii"),
        )
        for i, c in enumerate(columns)
    ]
    return _wide_to_long(row, structs)


def profile_word_counts(df: DataFrame, k: int = 10, columns: Sequence[str] | None = None) -> DataFrame:
    """The k most frequent white-space separated words per string column."""
    columns = list(columns or string_columns(df))
    frames = []
    for c in columns:
        words = df.select(F.explode(F.split(F.col(c), r"\s+")).alias("word")).where(F.col("word") != "")
        counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
        top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
        ranked = _ranked_top(top, [-F.col("count"), F.col("word")], ["word", "count"])
        frames.append(
            ranked.select(F.lit(c).alias("column"), F.col("rank").cast("int"), "word", F.col("count").cast("bigint"))
        )
    return _union(frames)


# ---------------------------------------------------------------- missing


def missing_pattern(df: DataFrame) -> Column:
    """Names of a row's missing cells, in table column order."""
    return F.array_compact(F.array(*[F.when(missing(df, c), F.lit(c)) for c in df.columns]))


def profile_missing(df: DataFrame) -> DataFrame:
    """Counts and shares of each set of columns missing together."""
    total = df.agg(F.count(F.lit(1))).scalar()
    patterns = df.select(missing_pattern(df).alias("missing_columns")).where(F.size("missing_columns") > 0)
    counted = patterns.groupBy("missing_columns").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        "missing_columns", F.col("rows").cast("bigint"), (F.col("rows") / total.cast("double")).alias("share")
    )


def profile_nullity_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation of missingness indicators for each pair of columns
    whose indicator is not constant.

    Rows are first reduced to their distinct missing patterns with counts
    (partial aggregation; the pattern table is small), and the indicator
    sums and pair co-occurrences are computed from that table, not per row.
    """
    cols = df.columns
    total = df.agg(F.count(F.lit(1))).scalar()
    patterns = (
        df.select(missing_pattern(df).alias("p"))
        .groupBy("p")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.size("p") > 0)
    )
    singles = patterns.select(F.explode("p").alias("c"), "rows").groupBy("c").agg(F.sum("rows").alias("s"))
    pairs = (
        patterns.select(F.explode("p").alias("a"), "p", "rows")
        .select("a", F.explode("p").alias("b"), "rows")
        .where(F.col("a") != F.col("b"))
        .groupBy("a", "b")
        .agg(F.sum("rows").alias("sab"))
    )
    n = total.cast("double")
    column_pairs = df.sparkSession.createDataFrame(
        [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i + 1, len(cols))], "a string, b string"
    )
    sa = singles.select(F.col("c").alias("a"), F.col("s").cast("double").alias("sa"))
    sb = singles.select(F.col("c").alias("b"), F.col("s").cast("double").alias("sb"))
    varying = (F.col("sa") < n) & (F.col("sb") < n)
    grid = column_pairs.join(sa, "a").join(sb, "b").where(varying)
    joined = grid.join(pairs, ["a", "b"], "left").withColumn("sab", F.coalesce(F.col("sab").cast("double"), F.lit(0.0)))
    num = n * F.col("sab") - F.col("sa") * F.col("sb")
    den = F.sqrt((n * F.col("sa") - F.col("sa") * F.col("sa")) * (n * F.col("sb") - F.col("sb") * F.col("sb")))
    return joined.select(
        F.col("a").alias("column_a"), F.col("b").alias("column_b"), F.try_divide(num, den).alias("value")
    )


# ---------------------------------------------------------------- rows


def profile_duplicates(df: DataFrame, k: int = 10) -> DataFrame:
    """The k most repeated whole rows with their copy counts."""
    cols = df.columns
    order = [F.col("copies").desc()] + [F.col(c).asc_nulls_first() for c in cols]
    return repeated_rows(df).orderBy(*order).limit(k).select(*cols, F.col("copies").cast("bigint"))


def profile_sample(df: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """First and last k rows by ``keys`` (only the key columns are returned)."""
    keyed = df.select(*keys)
    asc = [F.col(c).asc() for c in keys]
    desc = [F.col(c).desc() for c in keys]
    head = _ranked_top(keyed.orderBy(*asc).limit(k), [F.col(c) for c in keys], list(keys))
    tail = _ranked_top(keyed.orderBy(*desc).limit(k), [-F.col(c) for c in keys], list(keys))
    return head.select(F.lit("head").alias("end"), F.col("rank").alias("position"), *keys).unionByName(
        tail.select(F.lit("tail").alias("end"), F.col("rank").alias("position"), *keys)
    )


# ---------------------------------------------------------------- approx


def profile_distinct_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of non-missing values per column.

    Cells are reshaped to (column, 64-bit hash of the value) so that each
    column keeps one sketch per task, instead of one row holding every
    column's sketch.
    """
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.when(~missing(df, c), F.xxhash64(F.col(c))).alias("h"))
            for c in df.columns
        ]
    )
    hashed = df.select(F.inline(cells))
    estimates = hashed.groupBy("column").agg(F.approx_count_distinct("h", rsd).alias("estimate"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    return names.join(estimates, "column", "left").select(
        "column", F.coalesce(F.col("estimate"), F.lit(0)).cast("bigint").alias("estimate")
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Values carrying at least ``min_share`` of the rows, with their counts.

    Counting per value with map-side partial aggregation is exact and its
    shuffle is bounded by the number of distinct values.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("estimate"))
    return counts.where(F.col("estimate") >= total * F.lit(min_share)).select(
        column, F.col("estimate").cast("bigint")
    )


# ---------------------------------------------------------------- per-table summary


def double_text(c: Column) -> Column:
    """Shortest round-trip decimal text of a double, in plain notation."""
    java = c.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0"
    )
    return F.when(java.contains("E") & c.cast("decimal(38,18)").isNotNull(), plain).otherwise(java)


def column_summary(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, missing, distinct, and min/max as text for bigint and double.

    Columns of one type are counted together by (column, value), each cell on its
    own and in its own type. Distinct counts in one aggregate would repeat the
    whole row for each column instead.
    """
    by_type: dict[T.DataType, list[int]] = {}
    for i, f in enumerate(df.schema.fields):
        by_type.setdefault(f.dataType, []).append(i)
    frames = []
    for kind, places in by_type.items():
        names = [df.columns[i] for i in places]
        cells = [
            F.struct(F.lit(i).alias("column"), F.when(~missing(df, c), F.col(c)).alias("value"))
            for i, c in zip(places, names, strict=True)
        ]
        counts = value_counts(df.select(F.inline(F.array(*cells))))
        lo = hi = F.lit(None).cast("string")
        if isinstance(kind, T.DoubleType):
            lo, hi = double_text(F.min("value")), double_text(F.max("value"))
        elif isinstance(kind, (T.LongType, T.IntegerType)):
            lo, hi = F.min("value").cast("string"), F.max("value").cast("string")
        frames.append(
            counts.groupBy("column").agg(
                F.sum("cnt").alias("rows"),
                F.sum(F.when(F.col("value").isNull(), F.col("cnt"))).alias("missing"),
                F.count("value").alias("distinct"),
                lo.alias("min_value"),
                hi.alias("max_value"),
            )
        )
    # A table without rows has no counts, but its columns are listed.
    names = [F.struct(F.lit(i).alias("column"), F.lit(c).alias("name")) for i, c in enumerate(df.columns)]
    listed = df.sparkSession.range(0, 1, 1, 1).select(F.inline(F.array(*names)))
    return listed.join(_union(frames), "column", "left").select(
        F.lit(table).alias("table"),
        F.col("name").alias("column"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "missing", "distinct")],
        "min_value",
        "max_value",
    )


# ---------------------------------------------------------------- correlations


MAP_LOOKUP_MAX_VALUES = 10_000


def _rank_sums(df: DataFrame, columns: list[str], pairs: list[tuple[str, str]], counts: dict[str, int]) -> DataFrame:
    """Spearman value of each pair from mid-ranks.

    Ranks are computed once per column over its non-missing values
    (:func:`ranked_value_counts`). A column with at most
    ``MAP_LOOKUP_MAX_VALUES`` distinct values (measured first) looks its
    ranks up in arrays shipped to every task; a column with more joins its
    rank table on the value. Every pair's
    columns must be present on the same rows, so rank sums and sums of
    squares are per column and only the cross products are per pair;
    ``counts`` gives each column's non-missing rows.
    """
    values = df.select(*[as_double(df, c).alias(c) for c in columns])
    cells = values.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    ).where(F.col("value").isNotNull())
    ranks = materialize(
        ranked_value_counts(value_counts(cells)).select(
            "column", "value", ((F.col("start") + F.col("end") + 1) / 2.0).alias("rank")
        )
    )
    distinct = {r["column"]: r["n"] for r in ranks.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    lookups = {c: [] for c in columns if distinct.get(c, 0) <= MAP_LOOKUP_MAX_VALUES}
    for r in ranks.where(F.col("column").isin(*lookups)).collect():
        lookups[r["column"]].append((r["value"], r["rank"]))
    ranked = values
    for c in columns:
        if c not in lookups:
            own = ranks.where(F.col("column") == c).select(F.col("value").alias("_v"), F.col("rank").alias("_r"))
            ranked = ranked.join(own, ranked[c] == own["_v"], "left").drop(c, "_v").withColumnRenamed("_r", c)
    sums, gram = rank_moments(ranked, columns, lookups)
    index = {c: i for i, c in enumerate(columns)}
    rows = []
    for a, b in pairs:
        ia, ib = index[a], index[b]
        n = float(counts[a])
        sa, sb, saa, sbb, sab = sums[ia], sums[ib], gram[ia][ia], gram[ib][ib], gram[ia][ib]
        num = n * sab - sa * sb
        den2 = (n * saa - sa * sa) * (n * sbb - sb * sb)
        value = num / den2**0.5 if n >= 2 and den2 > 0 else None
        rows.append((a, b, "spearman", int(counts[a]), value))
    return df.sparkSession.createDataFrame(
        rows, "column_a string, column_b string, method string, n bigint, value double"
    )


def rank_moments(
    ranked: DataFrame, columns: list[str], lookups: dict[str, list[tuple[float, float]]] | None = None
) -> tuple[list[float], list[list[float]]]:
    """Column sums and the Gram matrix (sum of products) of rank columns.

    A column in ``lookups`` holds values still; their ranks are given there as (value, rank).

    Each task multiplies its Arrow batches as NumPy matrices (nulls count as
    zero) and emits one partial k x k matrix; the partials are summed by
    Spark, so only the k x k result - bounded by the column count - reaches
    the driver.
    """
    import numpy as np
    import pandas as pd

    k = len(columns)
    tables = {columns.index(c): np.array(sorted(found)).T for c, found in (lookups or {}).items() if found}

    def partial(batches):
        acc = np.zeros((k, k))
        tot = np.zeros(k)
        for pdf in batches:
            m = pdf[columns].to_numpy(dtype="float64", na_value=np.nan)
            for i, (values, ranks) in tables.items():
                at = np.minimum(np.searchsorted(values, m[:, i]), len(values) - 1)
                m[:, i] = np.where(np.isnan(m[:, i]), np.nan, ranks[at])
            m = np.nan_to_num(m)
            acc += m.T @ m
            tot += m.sum(axis=0)
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        cells = pd.DataFrame({"i": ii.ravel(), "j": jj.ravel(), "s": acc.ravel()})
        diag = pd.DataFrame({"i": np.arange(k), "j": np.full(k, -1), "s": tot})
        yield pd.concat([cells, diag], ignore_index=True).astype({"i": "int32", "j": "int32"})

    parts = ranked.select(*[F.col(c).cast("double").alias(c) for c in columns]).mapInPandas(
        partial, "i int, j int, s double"
    )
    total = materialize(parts.groupBy("i", "j").agg(F.sum("s").alias("s"))).collect()
    sums = [0.0] * k
    gram = [[0.0] * k for _ in range(k)]
    for r in total:
        if r["j"] < 0:
            sums[r["i"]] = r["s"]
        else:
            gram[r["i"]][r["j"]] = r["s"]
    return sums, gram


def spearman(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Spearman correlation of each pair of numeric columns over rows where
    both are present, tied values sharing their mean rank.

    Pairs whose columns are present on exactly the same rows share one rank
    computation per column; any other pair is ranked on its own rows.
    """
    columns = list(columns or numeric_columns(df))
    pairs = [(columns[i], columns[j]) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    # Sums of products of 0 and 1 count the rows on which both columns are present.
    _, both = rank_moments(df.select(*[(~missing(df, c)).cast("double").alias(c) for c in columns]), columns)
    present = {(a, b): int(both[i][j]) for i, a in enumerate(columns) for j, b in enumerate(columns)}
    shared = [(a, b) for a, b in pairs if present[a, a] == present[b, b] == present[a, b]]
    own = [(a, b) for a, b in pairs if (a, b) not in set(shared)]
    frames = []
    if shared:
        used = sorted({c for pair in shared for c in pair}, key=columns.index)
        frames.append(_rank_sums(df, used, shared, {c: present[c, c] for c in used}))
    for a, b in own:
        subset = df.where(~missing(df, a) & ~missing(df, b)).select(a, b)
        frames.append(_rank_sums(subset, [a, b], [(a, b)], dict.fromkeys([a, b], present[a, b])))
    return _union(frames)


def cramers_v(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cramér's V (no bias correction) for each pair of string/boolean columns.

    Rows are counted by pairs of values before the shuffle where both columns have few
    values. A column with many has nearly as many pairs as the table has rows. So
    the rows are dealt by its values once, and paired with all other columns there.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    columns = list(columns)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    texts = df.select(*[F.col(c).cast("string").alias(f"c{i}") for i, c in enumerate(columns)])
    distinct = texts.agg(*[F.approx_count_distinct(c).alias(c) for c in texts.columns]).first()
    by_size = sorted(range(len(columns)), key=lambda i: -distinct[i])
    many = [i for i in by_size if distinct[i] > MAP_LOOKUP_MAX_VALUES]
    sums = []
    for at, i in enumerate(many):
        others = [j for j in by_size if j not in many[: at + 1]]
        if others:
            dealt = texts.select(f"c{i}", *[f"c{j}" for j in others]).where(F.col(f"c{i}").isNotNull()).repartition(f"c{i}")
            sums.append(_contingency_sums(dealt, [(i, j) for j in others]))
    few = [(i, j) for i, j in pairs if i not in many and j not in many]
    if few:
        sums.append(_contingency_sums(texts, few))
    names = df.sparkSession.createDataFrame(
        [(min(i, j), max(i, j), columns[i], columns[j]) for i, j in pairs], "i int, j int, column_a string, column_b string"
    )
    k = F.least("r", "c") - 1
    chi2 = F.greatest(F.col("s") - 1, F.lit(0.0))  # divided by n
    return names.join(_union(sums), ["i", "j"], "left").select(
        "column_a",
        "column_b",
        F.lit("cramers_v").alias("method"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when((F.col("n") >= 2) & (k > 0), F.sqrt(chi2 / k)).alias("value"),
    )


def _contingency_sums(texts: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """``i, j, n, r, c, s`` of pairs of columns: rows with both values, distinct values of
    each, and the sum of o * o / (row total * column total) over the cells of their table.

    If the pairs share their first column and rows are dealt by it, cells and row
    totals need no shuffle. Column totals come from the cells' sums by second value.
    """
    first = {i for i, _ in pairs}
    a = f"c{first.pop()}" if len(first) == 1 else "a"
    each = [F.struct(F.lit(at).alias("pair"), *([F.col(f"c{i}").alias("a")] if a == "a" else []), F.col(f"c{j}").alias("b")) for at, (i, j) in enumerate(pairs)]
    values = texts.select(*([] if a == "a" else [a]), F.inline(F.array(*each))).where(F.col(a).isNotNull() & F.col("b").isNotNull())
    cells = values.groupBy(a, "pair", "b").agg(F.count(F.lit(1)).alias("o"))
    row = Window.partitionBy(a, "pair")
    o = F.col("o").cast("double")
    shares = cells.select("pair", "b", "o", (o * o / F.sum("o").over(row)).alias("share"), (F.min("b").over(row) == F.col("b")).alias("new"))
    totals = shares.groupBy("pair", "b").agg(F.sum("o").alias("o"), F.sum("share").alias("share"), F.count_if("new").alias("r"))
    sums = totals.groupBy("pair").agg(
        F.sum("o").alias("n"), F.sum("r").alias("r"), F.count(F.lit(1)).alias("c"), F.sum(F.col("share") / F.col("o")).alias("s")
    )
    ends = lambda pick: F.element_at(F.array(*[F.lit(pick(p)) for p in pairs]), F.col("pair") + 1)
    return sums.select(ends(min).alias("i"), ends(max).alias("j"), "n", "r", "c", "s")


def profile_correlations(df: DataFrame) -> DataFrame:
    """Spearman between numeric columns and Cramér's V between string/boolean columns.

    There is no row if the table has no two columns of either kind.
    """
    frames = []
    if len(numeric_columns(df)) > 1:
        frames.append(spearman(df))
    if len(string_columns(df) + boolean_columns(df)) > 1:
        frames.append(cramers_v(df))
    return _union(frames) if frames else df.sparkSession.createDataFrame([], CORRELATIONS)


# ---------------------------------------------------------------- alerts

DEFAULT_ALERTS = {
    "missing_share": 0.5,
    "zero_share": 0.5,
    "skewness": 20.0,
    "imbalance_share": 0.9,
    "high_cardinality": 50,
    "correlation": 0.9,
}


def profile_alerts(
    columns: DataFrame, numeric: DataFrame, top_values: DataFrame, correlations: DataFrame, thresholds=None
) -> DataFrame:
    """Alerts (column, alert, value, threshold) from the other profile tables.

    constant: one distinct value; unique: all present values distinct;
    missing: missing share above the threshold; zeros: zero share above it;
    skewed: |skewness| above it; imbalanced: the top value's share of rows
    above it; high_cardinality: a string column with more distinct values
    than the threshold; correlated: |correlation| above it (per pair, named
    'a~b').
    """
    t = dict(DEFAULT_ALERTS, **(thresholds or {}))
    # Several alerts read these; stored, they are computed once.
    columns, numeric = materialize(columns), materialize(numeric)

    def alert(frame: DataFrame, name: str, cond, value, threshold) -> DataFrame:
        return frame.where(cond).select(
            F.col("column"),
            F.lit(name).alias("alert"),
            value.cast("double").alias("value"),
            F.lit(threshold).cast("double").alias("threshold"),
        )

    frames = [
        alert(columns, "constant", F.col("distinct") == 1, F.col("distinct"), 1),
        alert(columns, "unique", F.col("is_unique"), F.col("distinct"), None),
        alert(columns, "missing", F.col("missing_share") > t["missing_share"], F.col("missing_share"), t["missing_share"]),
        alert(
            columns,
            "high_cardinality",
            (F.col("type") == "string") & (F.col("distinct") > t["high_cardinality"]),
            F.col("distinct"),
            t["high_cardinality"],
        ),
        alert(
            numeric,
            "zeros",
            F.try_divide(F.col("zeros").cast("double"), F.col("n").cast("double")) > t["zero_share"],
            F.try_divide(F.col("zeros").cast("double"), F.col("n").cast("double")),
            t["zero_share"],
        ),
        alert(numeric, "skewed", F.abs(F.col("skewness")) > t["skewness"], F.col("skewness"), t["skewness"]),
        alert(
            top_values.where(F.col("rank") == 1),
            "imbalanced",
            F.col("share") > t["imbalance_share"],
            F.col("share"),
            t["imbalance_share"],
        ),
        alert(
            correlations.withColumn("column", F.concat_ws("~", "column_a", "column_b")),
            "correlated",
            F.abs(F.col("value")) > t["correlation"],
            F.col("value"),
            t["correlation"],
        ),
    ]
    return _union(frames)
