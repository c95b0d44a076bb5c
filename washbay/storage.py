"""Where jobs write their tables: a run folder under the cluster's shared checkpoint folder.

The shared folder is the one the session names in ``spark.checkpoint.dir`` (or the
context's checkpoint directory). Only a local-mode session without either gets a fresh
folder of its own, since on a cluster a machine-local path is invisible to executors.
Every run writes into a new, uniquely named folder, so nothing is ever overwritten or
removed and a retried run never mixes with an earlier one.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        folder = tempfile.mkdtemp(prefix="washbay-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/washbay/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


class RunFolder:
    """Tables written by one run of a job, each in its own sub-folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_folder(spark, job).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, partition_by=None, hashes: Iterable[str] = ()) -> DataFrame:
        """Write ``df`` as a new parquet table and return it read back (lineage cut there).

        The run folder is new, so the table must not exist yet; nothing is ever replaced.
        ``hashes`` names Parquet columns whose values hardly repeat: no dictionary is tried for them.
        """
        writer = df.write.mode("errorifexists").options(**{f"parquet.enable.dictionary#{column}": "false" for column in hashes})
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_json(self, text: str, name: str) -> str:
        """Store a JSON document (a plan, a choice) as a one-line text table."""
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(self.path(name))
        return self.path(name)

    def read_json(self, name: str) -> str:
        return "\n".join(r["value"] for r in self.spark.read.text(self.path(name)).collect())
