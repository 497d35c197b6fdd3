"""Read and write reports in JSON Lines format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, from_json, posexplode, split
from pyspark.sql.types import StructType


def export_json(rows: DataFrame, folder: str) -> None:
    """Write JSON Lines to a new folder, with unquoted numbers, YYYY-MM-DD dates and explicit nulls."""
    rows.write.json(folder, ignoreNullFields=False, compression="none", lineSep="\n")


def read_numbered_records(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read one small exported file as ``record`` structs with a 1-based ``position``."""
    lines = array_remove(split("value", "\n"), "")
    numbered_df = spark.read.text(path, wholetext=True).select(posexplode(lines))
    return numbered_df.select(
        (col("pos") + 1).alias("position"), from_json("col", schema).alias("record")
    )
