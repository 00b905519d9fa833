"""Training results and model persistence."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopmill.sources.snapshot import parquet_snapshot
from shopmill.sources.stored import read_stored

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trained:
    """The result of a training job: predictions, an evaluation report and the model, if any."""

    predictions: DataFrame
    report: DataFrame
    model: PipelineModel | None = None

    def save(self, output_dir: str, name: str) -> "Trained":
        """Save the model to a new folder, then write ``<name>_report``, which references it."""
        report = self.report
        if self.model is not None:
            folder = f"{name}_model/{uuid.uuid4().hex[:8]}"
            self.model.write().session(report.sparkSession).save(
                f"{output_dir}/{folder}"
            )
            report = report.withColumn("model_folder", lit(folder))
        saved_report = parquet_snapshot(report, output_dir, f"{name}_report")
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %s", name, [row.asDict() for row in saved_report.collect()])
        return Trained(self.predictions, saved_report, self.model)


def load_model(spark: SparkSession, output_dir: str, name: str) -> PipelineModel:
    """Load the model most recently saved under ``name``."""
    report = read_stored(spark, output_dir, f"{name}_report")
    if "model_folder" not in report.columns:
        raise FileNotFoundError(f"the last {name} job saved no model")
    return PipelineModel.load(f"{output_dir}/{report.first().model_folder}")
