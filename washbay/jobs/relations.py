"""Jobs that look for relations between the columns of several tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from washbay.jobs.tables import load
from washbay.operators.dependencies import find_dependencies
from washbay.operators.formats import text_formats
from washbay.operators.gaps import missing_together
from washbay.operators.links import find_links
from washbay.storage import RunFolder


def column_dependencies(spark: SparkSession, folder: str, tables: tuple[str, ...] = ("movies", "partner_films")) -> DataFrame:
    """Which columns determine another column of their table, all but a twentieth of the rows."""
    found = [(table, *rule) for table in tables for rule in find_dependencies(load(spark, folder, table))]
    shape = "table_name string, determinant array<string>, dependent string, row_count long, violation_share double"
    return spark.createDataFrame(found, shape)


def columns_missing_together(spark: SparkSession, folder: str, tables: tuple[str, ...] = ("movies", "partner_films")) -> DataFrame:
    """Columns of each table whose values go missing in the same rows."""
    found = [missing_together(load(spark, folder, table)).select(F.lit(table).alias("table_name"), "*") for table in tables]
    return reduce(DataFrame.unionAll, found)


def text_value_formats(spark: SparkSession, folder: str, tables: tuple[str, ...] = ("movies", "partner_films")) -> DataFrame:
    """Formats that the values of each table's text columns follow. Values that follow none are written beside them."""
    run, formats = RunFolder(spark, "text_formats"), []
    for table in tables:
        found, others = text_formats(load(spark, folder, table))
        run.write(others.select(F.lit(table).alias("table_name"), "*"), f"unformatted-{table}")
        formats.append(found.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionAll, formats)


LINKED_TABLES = ("movies", "ratings", "partner_films", "customer", "supplier", "part", "orders", "lineitem", "nation", "region")


def table_links(spark: SparkSession, folder: str, tables: tuple[str, ...] = LINKED_TABLES) -> DataFrame:
    """Which columns refer to the key of another table, and how many of their references lead nowhere."""
    shape = "table_name string, column_name string, key_table string, key_column string, unknown_share double, covered_share double"
    return spark.createDataFrame(find_links({table: load(spark, folder, table) for table in tables}), shape)
