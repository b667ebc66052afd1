"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory, which has one Parquet file or directory per table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def row_count() -> Column:
    """Return the ``n_rows`` aggregate that ``skew_lookup_join`` requires in its lookup table."""
    return F.count("*").alias("n_rows")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, dropping existing columns with the same names."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    nested = df.select("*", struct_col.alias(temp_name))
    return (
        nested.drop(*nested.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )
