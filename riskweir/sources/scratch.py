"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskweir.schemas import CATEGORICAL_FIELDS
from riskweir.session import SKEW_JOIN_SETTINGS, session_settings
from riskweir.sources.files import RunFileManager

WRITE_OPTIONS = {
    # Readers only receive a directory after its write job has finished, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Attempting dictionary encoding on IDs, hashes and timestamps dominates write time and saves little space.
    "parquet.enable.dictionary": "false",
    **{f"parquet.enable.dictionary#{name}": "true" for name in CATEGORICAL_FIELDS},
}

# Maps each Spark application to its scratch directory and the file manager allowed to delete it.
_run_dirs: dict[str, tuple[str, RunFileManager]] = {}


@cache
def _create_local_root() -> str:
    return tempfile.mkdtemp(prefix="riskweir-")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return _create_local_root()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's scratch directory."""
    return f"{_get_run_dir(spark)}/{label}-{uuid.uuid4().hex}"


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory. DataFrames that depend on it must not be read afterwards."""
    if entry := _run_dirs.pop(_get_run_key(spark), None):
        run_dir, file_manager = entry
        file_manager.remove(run_dir)


class Stage:
    """A DataFrame materialized in scratch space.

    Reading ``rows`` is a column-pruned scan with no upstream lineage and accurate size statistics for the planner.
    ``count`` and any extra aggregates in ``metrics`` are observed during the write, without an additional job.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        spark = rows.sparkSession
        self._files = RunFileManager(spark)
        self.path = self._files.new_folder(f"{_get_run_dir(spark)}/stage-")
        observation = Observation()
        metric_exprs = [
            F.expr("count(*) AS count"),
            *(expr.alias(name) for name, expr in metrics.items()),
        ]
        with session_settings(spark, SKEW_JOIN_SETTINGS):
            rows.observe(observation, *metric_exprs).write.options(
                **WRITE_OPTIONS
            ).parquet(self.path)
        self.metrics: dict[str, Any] = observation.get
        self.count: int = self.metrics["count"]
        self.rows = spark.read.schema(rows.schema).parquet(self.path)

    def __enter__(self) -> "Stage":
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def discard(self) -> None:
        """Delete the staged files. ``rows`` must not be read afterwards."""
        self._files.remove(self.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to avoid recomputing it in a plan that reads it multiple times."""
    return Stage(rows).rows


def read_stages(stages: list[Stage]) -> DataFrame:
    """Read multiple stages with the same schema in a single scan."""
    first_df = stages[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(stage.path for stage in stages)
    )


def _get_run_key(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/{spark.sparkContext.applicationId}"


def _get_run_dir(spark: SparkSession) -> str:
    key = _get_run_key(spark)
    if key not in _run_dirs:
        file_manager = RunFileManager(spark)
        _run_dirs.setdefault(key, (file_manager.new_folder(f"{key}-"), file_manager))
    return _run_dirs[key][0]
