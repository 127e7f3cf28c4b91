"""Report writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def to_flat_text(df: DataFrame) -> DataFrame:
    """Render nested columns (arrays, maps, structs) as JSON text so CSV can hold them."""
    nested = (ArrayType, MapType, StructType)
    return df.withColumns({f.name: F.to_json(F.col(f.name)) for f in df.schema.fields
                           if isinstance(f.dataType, nested)})


def write_report_csv(df: DataFrame, path: str, *, mode: str = "errorifexists") -> None:
    """Write a report as comma-separated text with a header and no index column.

    Quotes inside values are doubled, and white space around values is kept. Nested columns become JSON text. The write is
    distributed: one file per partition under ``path``. An existing ``path`` is an error
    unless the caller passes another ``mode``.
    """
    (to_flat_text(df).write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
