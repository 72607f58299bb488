"""Plain Parquet tables, overwritten in full or by date partition."""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reelmart.storage.folders import StoragePath

logger = logging.getLogger(__name__)

# Spark's placeholder for a null value in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def date_partition(day: date | None) -> str:
    """Return Spark's partition folder name for a date."""
    return f"date={day.isoformat() if day else NULL_PARTITION}"


def parse_partition_date(folder: str) -> date | None:
    """Parse the date from a path that ends in a `date_partition` folder name."""
    value = folder.rpartition("date=")[2]
    return None if value == NULL_PARTITION else date.fromisoformat(value)


def build_overwrite_writer(
    df: DataFrame,
    by_date: bool = False,
    mode: str = "static",
    carried: Iterable[DataFrame] = (),
) -> DataFrameWriter:
    """Build a writer that overwrites its target, ignoring the session's partition overwrite mode.

    Rebalancing produces a few evenly sized files per date: small partitions share a task and large
    ones are split. `carried` rows come from already balanced files, so they are written without a shuffle.
    """
    df = df.hint("rebalance", "date") if by_date else df
    for unchanged_df in carried:
        df = df.union(unchanged_df.select(*df.columns))
    writer = df.write.partitionBy("date") if by_date else df.write
    return writer.mode("overwrite").option("partitionOverwriteMode", mode)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a write to `path` has finished, based on its `_SUCCESS` marker."""
    return StoragePath(spark, f"{path}/_SUCCESS").exists()


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with its columns in `schema` order, as Spark otherwise puts partition columns last."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_sql(path: str, schema: StructType) -> str:
    """Return the SQL equivalent of `read_table`. Casts override the types Spark infers from partition folder names."""
    casts = [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return f"SELECT {', '.join(casts)} FROM parquet.{quote_identifier(path)}"


def write_table(df: DataFrame, path: str, by_date: bool = False) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    spark = df.sparkSession
    build_overwrite_writer(df, by_date).parquet(path)
    if by_date and not any(
        name.startswith("date=") for name in StoragePath(spark, path).names()
    ):
        write_empty_partition(df, path, None)
    logger.info("wrote %s", path)
    return read_table(spark, path, df.schema)


def overwrite_date_partitions(df: DataFrame, path: str, dates: Iterable[date]) -> None:
    """Overwrite exactly the given date partitions, including those with no rows in `df`."""
    dates = list(dates)
    df = df.where(col("date").isin(dates))
    non_empty_dates = {row.date for row in df.select("date").distinct().collect()}
    build_overwrite_writer(df, by_date=True, mode="dynamic").parquet(path)
    for day in dates:
        if day not in non_empty_dates:
            write_empty_partition(df, path, day)


def write_empty_partition(df: DataFrame, path: str, day: date | None) -> None:
    """Write an empty partition. Readers need a file to infer the schema, and an empty partitioned write creates none."""
    build_overwrite_writer(df.drop("date").limit(0)).parquet(
        f"{path}/{date_partition(day)}"
    )
