"""Bounded-memory estimates: distinct counts, heavy hitters and quantiles.

Each estimate is a mergeable sketch built per task and combined after the shuffle, so
memory per group stays fixed however many rows or distinct values arrive:

* distinct counts: HyperLogLog (``hll_sketch_agg``), exact-valued for small sets;
* heavy hitters: a frequent-items sketch (``approx_top_k``), count error about
  3.5 / ``max_tracked`` of the rows;
* quantiles: ``percentile_approx`` (a mergeable quantile summary), rank error
  1 / ``accuracy`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
DEFAULT_MAX_TRACKED = 10000
DEFAULT_ACCURACY = 10000


def distinct_estimate(col: str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated distinct count of ``col`` as a rounded long."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("long")


def distinct_per_group(df: DataFrame, group_col: str, value_col: str,
                       out_col: str = "distinct_values", lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct ``value_col`` per ``group_col`` (null groups and values dropped)."""
    return (df.where(F.col(group_col).isNotNull() & F.col(value_col).isNotNull())
              .groupBy(group_col).agg(distinct_estimate(value_col, lg_k).alias(out_col)))


def daily_sketches(df: DataFrame, day_col: str, group_col: str, value_col: str,
                   lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """One sketch of the distinct ``value_col`` per day and group, in the binary column ``sketch``.

    Sketches of the same day may be added later: merged, they count each value once.
    """
    return df.groupBy(day_col, group_col).agg(F.hll_sketch_agg(value_col, lg_k).alias("sketch"))


def distinct_over_days(daily: DataFrame, day_col: str, group_col: str, days: int,
                       out_col: str = "distinct_values") -> DataFrame:
    """Estimated distinct values per day and group over that day and the ``days - 1`` before it.

    ``daily`` comes from :func:`daily_sketches`, from which alone the answer is made. Only days on which the
    group has a sketch of its own give a row. Estimates are off by 0.8 % typically (for the default size)
    and exact for small numbers.
    """
    period = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = daily.withColumn("later", period).groupBy(
        F.date_add(day_col, F.col("later")).alias(day_col), group_col).agg(
        F.hll_union_agg("sketch").alias("sketch"), F.min("later").alias("nearest"))
    return spread.where("nearest = 0").select(
        day_col, group_col, F.round(F.hll_sketch_estimate("sketch")).cast("long").alias(out_col))


def heavy_hitters(df: DataFrame, col: str, k: int = 10,
                  max_tracked: int = DEFAULT_MAX_TRACKED) -> DataFrame:
    """The ``k`` most frequent values with estimated counts: ``(rank, value, est)``.

    Ranked by estimate descending, ties by value ascending.
    """
    top = df.where(F.col(col).isNotNull()).select(
        F.expr(f"approx_top_k(`{col}`, {int(k)}, {int(max_tracked)})").alias("top"))
    items = top.select(F.inline("top")).toDF("value", "est")
    order = Window.orderBy(F.desc("est"), F.asc("value"))
    return items.select(F.row_number().over(order).cast("int").alias("rank"),
                        F.col("value").cast("string").alias("value"),
                        F.col("est").cast("long").alias("est"))


def quantiles(df: DataFrame, col: str, probabilities: list[float],
              accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``(q, value)`` for each probability; values are input values of about that rank."""
    qs = F.percentile_approx(col, probabilities, accuracy)
    return (df.where(F.col(col).isNotNull()).agg(qs.alias("v"))
              .select(F.posexplode("v").alias("i", "value"))
              .select(F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]),
                                   F.col("i") + 1).alias("q"),
                      F.col("value").cast("long").alias("value")))
