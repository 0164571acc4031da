"""Scratch folders on storage shared by all executors."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from backhaul.errors import BackhaulError
from backhaul.session import is_local
from backhaul.sources.storage import join_path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder. Only local sessions default to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise BackhaulError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="backhaul-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(
        get_shared_folder(spark), "backhaul", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss. Unlike ``checkpoint()``, it is columnar and
    has accurate size statistics, which Spark uses to decide whether to broadcast. ``spark`` is
    the session to read it with; a micro-batch's own session has adaptive execution disabled.
    """
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, f"scratch/{spark.sparkContext.applicationId}/step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]
