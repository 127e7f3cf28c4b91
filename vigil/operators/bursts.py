"""Trailing-window request rates and flood (burst) detection.

For each request at time ``t`` the rate is the number of requests from the same client in
``(t - w, t]``. A sliding RANGE frame re-aggregates the whole frame for every row, which
is quadratic for a flooding client, and a plain ``partitionBy(ip)`` puts the busiest
client in a single task. This module avoids both:

* **Two growing frames instead of a sliding one.** ``le_t`` = rows with time <= t (a
  running count over ``RANGE UNBOUNDED PRECEDING .. CURRENT ROW``), ``le_t_minus_w`` =
  the largest running count among rows with time <= t - w (``RANGE UNBOUNDED PRECEDING ..
  w PRECEDING``). Both are incremental frames, so the cost is the sort, not rows x frame.
  The rate is their difference, and rows at the same instant count together.
* **Time-bucketed partitions.** Rows are partitioned by ``(client, bucket)`` where a bucket
  spans ``bucket_seconds`` (>= w). A row within ``w`` of the next bucket's start is also
  copied into that bucket as context, so every owned row sees its whole window. With the
  default hour buckets and a 60 s window about 1.7% of rows are copied, and one client's
  traffic spreads over as many tasks as it has active hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import small_side

DEFAULT_WINDOW_SECONDS = 60
DEFAULT_THRESHOLD = 50
DEFAULT_BUCKET_SECONDS = 3600


def trailing_counts(df: DataFrame, key_col: str, time_col: str, *,
                    window_seconds: int = DEFAULT_WINDOW_SECONDS,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                    out_col: str = "req_per_window") -> DataFrame:
    """Add ``out_col``: rows with the same key and time in ``(t - w, t]``.

    Rows with a null key or time are dropped (they neither get nor add a count).
    """
    if bucket_seconds < window_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    w_us = int(window_seconds * 1_000_000)
    b_us = int(bucket_seconds * 1_000_000)
    micros = F.unix_micros(F.col(time_col))
    rows = (df.where(F.col(key_col).isNotNull() & F.col(time_col).isNotNull())
              .withColumn("_t", micros)
              .withColumn("_b", F.floor(F.col("_t") / F.lit(b_us))))
    # copy rows near the end of a bucket into the next bucket as context
    near_next = F.col("_t") > (F.col("_b") + 1) * F.lit(b_us) - F.lit(w_us)
    rows = rows.withColumn(
        "_part", F.explode(F.when(near_next, F.array(F.col("_b"), F.col("_b") + 1))
                           .otherwise(F.array(F.col("_b")))))
    spec = Window.partitionBy(key_col, "_part").orderBy("_t")
    le_t = F.count(F.lit(1)).over(spec.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_le_t", le_t)
    le_prev = F.max("_le_t").over(spec.rangeBetween(Window.unboundedPreceding, -w_us))
    rows = rows.withColumn(out_col, F.col("_le_t") - F.coalesce(le_prev, F.lit(0)))
    return rows.where(F.col("_part") == F.col("_b")).drop("_t", "_b", "_part", "_le_t")


def offenders(rates: DataFrame, key_col: str, *, threshold: int = DEFAULT_THRESHOLD,
              rate_col: str = "req_per_window", peak_col: str = "peak_per_window") -> DataFrame:
    """Distinct keys whose rate reaches ``threshold`` on some row, with their peak rate.

    The filter runs before the aggregation, so only flooding rows are shuffled.
    """
    return (rates.where(F.col(rate_col) >= threshold)
                 .groupBy(key_col).agg(F.max(rate_col).alias(peak_col)))


def flag_offenders(df: DataFrame, offender_keys: DataFrame, key_col: str,
                   flag_col: str = "ddos_flag") -> DataFrame:
    """Set ``flag_col`` on every row whose key is an offender (all of its rows).

    The offenders (one row per flooding client) are computed first, so that ``df`` is not
    shuffled to attach them unless there are very many.
    """
    marks = small_side(offender_keys.select(key_col).distinct(), "offenders").withColumn(
        "_hit", F.lit(True))
    return (df.join(marks, key_col, "left")
              .withColumn(flag_col, F.coalesce(F.col("_hit"), F.lit(False)))
              .drop("_hit"))


def offender_keys(df: DataFrame, key_col: str, time_col: str, *,
                  window_seconds: int = DEFAULT_WINDOW_SECONDS,
                  threshold: int = DEFAULT_THRESHOLD,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Distinct keys whose trailing-window count reaches ``threshold`` on some row.

    Equivalent to :func:`offenders` over :func:`trailing_counts`, but with one ``lag``
    instead of two range frames: in time order, ``threshold`` rows fall inside some window
    ``(t - w, t]`` exactly when a row lies less than ``w`` after the row ``threshold - 1``
    places before it. Rows are partitioned by (key, time bucket) with the previous
    bucket's last window copied in, as in :func:`trailing_counts`, so every row sees all
    of its predecessors that could be inside its window.
    """
    if bucket_seconds < window_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    w_us = int(window_seconds * 1_000_000)
    b_us = int(bucket_seconds * 1_000_000)
    rows = (df.where(F.col(key_col).isNotNull() & F.col(time_col).isNotNull())
              .select(key_col, F.unix_micros(F.col(time_col)).alias("_t"))
              .withColumn("_b", F.floor(F.col("_t") / F.lit(b_us))))
    near_next = F.col("_t") > (F.col("_b") + 1) * F.lit(b_us) - F.lit(w_us)
    rows = rows.withColumn(
        "_part", F.explode(F.when(near_next, F.array(F.col("_b"), F.col("_b") + 1))
                           .otherwise(F.array(F.col("_b")))))
    spec = Window.partitionBy(key_col, "_part").orderBy("_t")
    earlier = F.lag("_t", threshold - 1).over(spec)
    return (rows.withColumn("_earlier", earlier)
                .where(F.col("_t") - F.col("_earlier") < F.lit(w_us))
                .select(key_col).distinct())


def merged_stretches(rows: DataFrame, key_col: str, first: dict[str, Column],
                     merge: dict[str, Column],
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Join rows of a key into stretches: a row that starts by the ``reach`` so far continues one.

    ``rows`` has ``start`` and ``reach`` in microseconds. ``first`` aggregates rows, and ``merge`` the
    results of ``first``. Rows are merged within (key, time bucket) first; only the stretches that
    are left meet in one task per key, so a busy client does not.
    """
    def merged(part: DataFrame, by: list[str], values: dict[str, Column]) -> DataFrame:
        order = Window.partitionBy(*by).orderBy("start", "reach")
        before = F.max("reach").over(order.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.when(F.col("start") <= before, 0).otherwise(1)
        return (part.withColumn("_opens", opens)
                .withColumn("_stretch", F.sum("_opens").over(
                    order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .groupBy(*by, "_stretch")
                .agg(F.min("start").alias("start"), F.max("reach").alias("reach"),
                     *[value.alias(name) for name, value in values.items()]))

    bucket = F.floor(F.col("start") / F.lit(bucket_seconds * 1_000_000))
    short = merged(rows.withColumn("_bucket", bucket), [key_col, "_bucket"], first)
    return merged(short.drop("_stretch"), [key_col], merge).drop("_stretch")


def flood_spans(df: DataFrame, key_col: str, time_col: str, *,
                window_seconds: int = DEFAULT_WINDOW_SECONDS,
                threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``span_start``, ``span_end`` and ``peak_per_window`` of each time a key floods.

    The rate at a moment is the number of rows in the window that ends there. Once a row brings it
    to ``threshold``, it stays there until the row ``threshold - 1`` places earlier leaves the
    window; such intervals are merged. Every row sees its whole window, as in
    :func:`trailing_counts`.
    """
    width = F.lit(int(window_seconds * 1_000_000))
    rates = trailing_counts(df.select(key_col, time_col), key_col, time_col,
                            window_seconds=window_seconds)
    peaks = rates.where(F.col("req_per_window") >= threshold).select(
        key_col, F.unix_micros(time_col).alias("start"), "req_per_window").distinct()
    # The row that many places back is the first of the window's latest ``threshold`` rows.
    hot = df.join(small_side(peaks.select(key_col).distinct(), "flooding-keys"), key_col, "left_semi")
    bucket = F.lit(DEFAULT_BUCKET_SECONDS * 1_000_000)
    rows = hot.where(F.col(time_col).isNotNull()).select(key_col, F.unix_micros(time_col).alias("start"))
    rows = rows.withColumn("_part", F.explode(F.array_distinct(F.array(
        F.floor(F.col("start") / bucket), F.floor((F.col("start") + width) / bucket)))))
    order = Window.partitionBy(key_col, "_part").orderBy("start")
    rows = (rows.withColumn("reach", F.lag("start", threshold - 1).over(order) + width)
            .where((F.col("reach") > F.col("start")) & (F.col("_part") == F.floor(F.col("start") / bucket)))
            .groupBy(key_col, "start").agg(F.max("reach").alias("reach")))
    peak = F.max("req_per_window")
    spans = merged_stretches(rows.join(peaks, [key_col, "start"]), key_col,
                             {"req_per_window": peak}, {"peak_per_window": peak})
    return spans.select(key_col, F.timestamp_micros("start").alias("span_start"),
                        F.timestamp_micros("reach").alias("span_end"), "peak_per_window")
