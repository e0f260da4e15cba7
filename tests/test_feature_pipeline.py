"""Feature steps as a Spark ML pipeline: fitted and saved here, loaded and applied by another process."""

import datetime as dt
import subprocess
import sys
from pathlib import Path

from pyspark.ml import Pipeline, PipelineModel

import panelcast
from panelcast.operators.features import HorizonFeatures, Normalizer
from panelcast.session import fresh_path

APPLY = """
import sys
from pyspark.ml import PipelineModel
from panelcast.session import build_session

model, panel, out = sys.argv[1:]
spark = build_session("local[2]", **{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"})
PipelineModel.load(model).transform(spark.read.parquet(panel)).write.parquet(out)
"""


def test_another_process_applies_the_saved_pipeline(spark):
    rows = [(a, dt.date(2000 + i // 12, i % 12 + 1, 1), float(a * i % 7), None if i > 37 else float(i)) for a in (1, 2) for i in range(40)]
    panel = spark.createDataFrame(rows, "area_id long, period date, y double, x double")
    steps = Pipeline(stages=[Normalizer(["x"]), HorizonFeatures("y", ["x"], h=2, n=6)])
    unfitted = fresh_path(spark, "steps")
    steps.save(unfitted)
    fitted = Pipeline.load(unfitted).fit(panel.where("period < '2003-01-01' or x is null"))
    model, stored, out = (fresh_path(spark, name) for name in ("model", "panel", "features"))
    fitted.save(model)
    panel.write.parquet(stored)
    subprocess.run([sys.executable, "-c", APPLY, model, stored, out], check=True, timeout=300, cwd=Path(panelcast.__file__).parents[1])
    got, want = spark.read.parquet(out), fitted.transform(panel)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    assert PipelineModel.load(model).stages[1].max_lag == 8
