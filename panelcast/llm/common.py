"""What the text operators share: reading documents, batch sizes and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import configure, fresh_path

# Rows and bytes that one Arrow batch carries to Python. Texts can be very long,
# so batches are kept small; a batch has one row at least.
ARROW_ROWS = 256
ARROW_BYTES = 8_000_000


def prepare(spark: SparkSession) -> SparkSession:
    """The session with the settings that the text operators need."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder, with the session prepared for text work."""
    return prepare(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Cuts lineage in a way that survives lost executors and keeps the columns
    compressed, unlike a checkpoint of rows.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
