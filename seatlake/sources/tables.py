"""A table folder holds one Parquet dataset per table, named ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlake.schema import FACT_SCHEMA, PLAN_LINES_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder. Filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The admission-plan fact with its declared schema (18 texts and ``fetched_at``)."""
    df = spark.read.schema(FACT_SCHEMA).parquet(table_path(tables_dir, "admission_plans"))
    return df.select(*[F.col(f.name) for f in FACT_SCHEMA.fields])


def read_plan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw plan-file lines: ``line_id``, ``file_name``, ``line``."""
    return spark.read.schema(PLAN_LINES_SCHEMA).parquet(table_path(tables_dir, "plan_lines"))
