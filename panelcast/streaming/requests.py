"""Forecast requests answered as they stream in, once per request id.

Answers come from a stored per-area drift-state table (a stream-static join
on area and month). Each micro-batch drops ids already answered (an anti-join
with the answer table) and repeats within the batch, then upserts its answers
keyed by (request, step, level), so retries and replayed batches add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import requests as RQ
from panelcast.plans.serve import ANSWER_SCHEMA, store_answers
from panelcast.sources import stores as S
from panelcast.sources.tables import SCHEMAS


class RequestAnswerStream:
    """Streaming job: landed request files in, pinned answers table out."""

    def __init__(self, spark: SparkSession, landing: str, areas: DataFrame, specs: DataFrame, state: DataFrame,
                 base: str):
        self.spark, self.landing, self.areas, self.specs, self.base = spark, landing, areas, specs, base
        S.write_table(state, self.state_path)
        self.state = spark.read.parquet(self.state_path)

    @property
    def state_path(self) -> str:
        return f"{self.base}/drift_state"

    @property
    def answers(self) -> str:
        return f"{self.base}/answers"

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    def process_batch(self, batch: DataFrame, _epoch: int) -> None:
        spark = self.spark
        fresh = RQ.distinct_requests(batch)
        if S.table_exists(spark, self.answers):
            done = spark.read.schema(ANSWER_SCHEMA).parquet(self.answers).select("request_id").distinct()
            fresh = fresh.join(done, "request_id", "left_anti")
        valid = RQ.validate_requests(fresh, self.areas, self.specs).where(F.col("status") == "ok")
        answers = RQ.drift_forecasts(valid, self.state)
        store_answers(spark, answers, fresh, self.answers)

    def run(self, files_per_batch: int = 1) -> None:
        stream = (
            self.spark.readStream.schema(SCHEMAS["forecast_requests"])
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
        if not S.table_exists(self.spark, self.answers):
            return self.spark.createDataFrame([], ANSWER_SCHEMA)
        return S.read_back(self.spark, self.answers, ANSWER_SCHEMA)
