"""Monthly values kept current while observations stream in landing order.

Each micro-batch is merged into the stored current-observation table (a later
revision replaces an earlier one, whatever order rows arrive in), then only
the (area, series, month) groups the batch touched are re-reduced and upserted
into the monthly table. The stored tables are the operator's state: they are
bounded by the data's keys, survive restarts, and make a replayed batch a
no-op. The stream's checkpoint records which landed files are done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.calendar import month_start
from panelcast.operators.resample import MONTH_KEYS, monthly_by_reducer
from panelcast.plans.store import OBS_SCHEMA, STORED_OBS_SCHEMA, merge_observations
from panelcast.sources import observations as O
from panelcast.sources import stores as S
from panelcast.sources.tables import SCHEMAS

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("series_code", T.StringType()),
        T.StructField("period", T.DateType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("n_obs", T.LongType()),
    ]
)


class MonthlyValuesStream:
    """Streaming job: landed observation files in, monthly values table out."""

    def __init__(self, spark: SparkSession, landing: str, meta: DataFrame, base: str):
        self.spark, self.landing, self.meta, self.base = spark, landing, meta, base

    @property
    def observations(self) -> str:
        return f"{self.base}/observations"

    @property
    def monthly(self) -> str:
        return f"{self.base}/monthly"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    def process_batch(self, batch: DataFrame, _epoch: int) -> None:
        spark = self.spark
        batch = batch.persist()
        try:
            merge_observations(spark, self.observations, batch, self.meta)
            touched = (
                O.classify_observations(batch, self.meta)
                .where(F.col("reject_reason").isNull())
                .select("area_id", "series_code", month_start("obs_ts").alias("period"))
                .distinct()
            )
            if touched.isEmpty():
                return
            stored = spark.read.schema(STORED_OBS_SCHEMA).parquet(self.observations)
            months = touched.select(F.col("period").alias("obs_month"))
            current = S.in_partitions(stored, months, ["obs_month"]).select(*OBS_SCHEMA.fieldNames())
            values = monthly_by_reducer(current, self.meta)
            changed = values.join(
                touched, [values[k].eqNullSafe(touched[k]) for k in MONTH_KEYS], "left_semi"
            )
            S.upsert(spark, self.monthly, changed.select(*MONTHLY_SCHEMA.fieldNames()), MONTH_KEYS, ["period"])
        finally:
            batch.unpersist()

    def run(self, files_per_batch: int = 1) -> None:
        """Process every landed file not yet done, then stop (restartable)."""
        stream = (
            self.spark.readStream.schema(SCHEMAS["observations"])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(self.landing)
        )
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def result(self) -> DataFrame:
        return S.read_back(self.spark, self.monthly, MONTHLY_SCHEMA)
