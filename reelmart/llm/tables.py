"""Load corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmart.llm.factorization import FactorizationMachine
from reelmart.llm.toxicity import is_held_out, train_toxicity_model


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_toxicity_model(spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """Train a toxicity model on the labelled documents in `data_dir`, excluding the holdout set."""
    labels = read(spark, data_dir, "labels").where(~is_held_out(col("doc_id")))
    return train_toxicity_model(read(spark, data_dir, "documents"), labels)
