"""Session-level helpers: the shared work folder and filesystem settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that persist tables, checkpoints or landed files put them below this folder so that every
    executor sees them and a lost executor loses nothing.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by all executors"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder; never reused."""
    return f"{shared_dir(spark)}/vitrine/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` once to ``location`` and read it back: reused inputs are computed once and
    their lineage is cut."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def allow_colons_in_local_names(spark: SparkSession) -> None:
    """Let the local filesystem open files whose names hold colons.

    Landed files are named after a local date-time (``imoveis_2025-01-07 07:41:28-03:00.jsonl``).
    Hadoop's checksummed local filesystem fails to build the side ``.crc`` path for such names;
    the raw local filesystem has no side files. Object stores are unaffected.
    """
    spark.conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    spark.conf.set("fs.file.impl.disable.cache", "true")


def new_table_name(prefix: str) -> str:
    """A unique catalog table name for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
