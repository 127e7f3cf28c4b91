"""What changed between two loads of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_difference(before: DataFrame, after: DataFrame, key_col: str) -> DataFrame:
    """One row per key that is not alike in both loads: ``change, changed_columns, copies_before, copies_after``.

    ``change`` is the first of ``added``, ``removed``, ``changed`` (some column differs, named in
    ``changed_columns``) and ``recounted`` (only the number of rows differs). Both loads have the same
    columns. Within a load, rows with equal keys are taken as copies, and one stands for all. Two nulls are
    equal. Rows without key are left out.

    Values are compared by 64-bit hashes, so long texts are not shuffled; of 2^64 changed values, one would
    be overlooked. Counts and hashes are combined per key before they are shuffled.
    """
    columns = sorted(c for c in before.columns if c != key_col)
    prints = F.array(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in columns])

    def marked(load: DataFrame, later: bool) -> DataFrame:
        return load.where(F.col(key_col).isNotNull()).select(
            key_col, F.lit(int(later)).alias("later"), prints.alias("prints"))

    both = marked(before, False).union(marked(after, True)).groupBy(key_col).agg(
        F.count_if(F.col("later") == 0).alias("copies_before"), F.count_if(F.col("later") == 1).alias("copies_after"),
        F.min(F.when(F.col("later") == 0, F.col("prints"))).alias("old"),
        F.min(F.when(F.col("later") == 1, F.col("prints"))).alias("new"))
    differs = F.zip_with("old", "new", lambda old, new: ~old.eqNullSafe(new))
    names = F.transform(F.filter(F.arrays_zip(F.array(*map(F.lit, columns)).alias("name"), differs.alias("differs")),
                                 lambda c: c["differs"]), lambda c: c["name"])
    none = F.array().cast("array<string>")
    change = (F.when(F.col("copies_before") == 0, "added").when(F.col("copies_after") == 0, "removed")
              .when(F.size("changed_columns") > 0, "changed")
              .when(F.col("copies_before") != F.col("copies_after"), "recounted"))
    return (both.withColumn("changed_columns", F.coalesce(names, none)).withColumn("change", change)
            .where("change IS NOT NULL")
            .select(key_col, "change", "changed_columns", "copies_before", "copies_after"))
