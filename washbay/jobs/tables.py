"""Loading the input tables of the jobs by name from a folder of parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over views named after the tables."""
    from importlib.resources import files

    return files("washbay.jobs").joinpath("sql", f"{name}.sql").read_text()
