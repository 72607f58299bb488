"""Corpus table schemas, synthetic text generators and shared test helpers."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelmart.definitions import get_sql_definition
from tests.comparing import assert_same_rows

ID = pa.int64()
TEXT = pa.string()
NUMBER = pa.int32()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": ID, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": ID}
    ),
    "embeddings": pa.schema(
        {"vec_id": ID, "embedding": pa.list_(pa.float32()), "label": NUMBER}
    ),
    "pages": pa.schema({"page_id": ID, "url": TEXT, "html": TEXT}),
    "benchmark": pa.schema({"item_id": ID, "text": TEXT}),
    "labels": pa.schema({"doc_id": ID, "toxic": NUMBER, "quality": NUMBER}),
    "conversations": pa.schema({"conv_id": ID, "turn": ID, "role": TEXT, "text": TEXT}),
}
DOCS_SCHEMA = "doc_id long, text string"

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "Score",
    "hash",
    "ticket",
    "place",
    "rank",
    "digest",
    "contaminated",
    "_salt",
    "_carried0",
    "a.b",
)


def words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choice("bdgklmnrst") + rng.choice("aeiu") for _ in range(2))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def assert_matches_reference_sql(job, spark, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = pa.table(connection.sql(get_sql_definition(job)))
    actual_df = job(spark, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)
