"""Loading raw plan files and reference lists into tables.

Raw plan files are tab-delimited lines of the 18 fact columns. Loading them
goes through :func:`parse_plan_lines`; :func:`validate_plan_lines` checks the
field count first, so only well-formed lines reach the fact.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatlake.schema import LOOKUP_COLUMNS, RAW_FACT_SCHEMA, TEXT_COLUMNS, lookup_schema
from seatlake.session import work_root
from seatlake.sources.delimited import field_count, parse_delimited
from seatlake.sources.stored import append_to_table

FIELD_COUNT = len(TEXT_COLUMNS)


def parse_plan_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split each tab-delimited line into the 18 text columns (``\\N`` is null, nothing trimmed)."""
    carried = keep if keep is not None else ["line_id"]
    return parse_delimited(lines, TEXT_COLUMNS, line_col="line", sep="\t", keep=carried)


def read_plan_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw plan files as lines: ``file_name`` and ``line`` (blank lines kept, nothing trimmed)."""
    raw = spark.read.text(path)
    return raw.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))


def load_plan_lines(spark: SparkSession, lines: DataFrame, namespace: str, table: str) -> DataFrame:
    """Append parsed lines to the stored fact table; loading the same lines again appends them again."""
    rows = parse_plan_lines(lines, keep=[])
    typed = rows.select(*[F.col(f.name).cast(T.StringType()).alias(f.name) for f in RAW_FACT_SCHEMA.fields])
    return append_to_table(spark, typed, namespace, table)


def line_status(lines: DataFrame) -> DataFrame:
    """Per line: ``n_fields`` (tabs + 1) and ``status`` ('blank', 'short', 'long' or 'ok')."""
    n = field_count(F.col("line"), "\t")
    status = (
        F.when(F.col("line") == F.lit(""), F.lit("blank"))
        .when(n < FIELD_COUNT, F.lit("short"))
        .when(n > FIELD_COUNT, F.lit("long"))
        .otherwise(F.lit("ok"))
    )
    return lines.select("line_id", "file_name", n.cast("int").alias("n_fields"), status.alias("status"), "line")


def validate_plan_lines(lines: DataFrame) -> DataFrame:
    """``line_id``, ``file_name``, ``n_fields``, ``status`` for every line."""
    return line_status(lines).drop("line")


VALIDATE_PLAN_LINES_SQL = """
SELECT line_id, file_name, CAST(len(string_split(line, chr(9))) AS INTEGER) AS n_fields,
       CASE WHEN line = '' THEN 'blank' WHEN len(string_split(line, chr(9))) < 18 THEN 'short'
            WHEN len(string_split(line, chr(9))) > 18 THEN 'long' ELSE 'ok' END AS status
FROM plan_lines
"""


def route_plan_lines(lines: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Write parsed 'ok' lines to ``good_path`` and the other lines, unchanged, with status to quarantine.

    Each write reads the lines once; they are not cached, since counting tabs
    again costs less than holding every raw line.
    """
    checked = line_status(lines)
    bad = checked.where(F.col("status") != F.lit("ok")).select("line_id", "file_name", "line", "status")
    bad.write.mode("append").parquet(quarantine_path)
    good = parse_plan_lines(checked.where(F.col("status") == F.lit("ok")), keep=["line_id"])
    good.write.mode("append").parquet(good_path)


def load_new_files(spark: SparkSession, lines: DataFrame, target: str, ledger: str) -> DataFrame:
    """Load lines of files not yet recorded in ``ledger``; reruns add nothing.

    The target is partitioned by ``file_name`` and written with dynamic
    partition overwrite, so a file that is loaded again after a failure
    between the two writes replaces its own partition instead of doubling
    it. The names of the new files are fixed first and recorded after the
    data, so a file that arrives during a load waits for the next one.
    """
    names = lines.select(F.col("file_name").alias("new_file")).distinct()
    try:
        done = spark.read.parquet(ledger)
        names = names.join(done, F.col("new_file").eqNullSafe(F.col("file_name")), "left_anti")
    except Exception as exc:  # no ledger yet: first run
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
    work_root(spark)
    names = names.checkpoint()
    fresh = lines.join(names, F.col("file_name").eqNullSafe(F.col("new_file")), "left_semi")
    (
        parse_plan_lines(fresh, keep=["file_name", "line_id"]).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(target)
    )
    names.select(F.col("new_file").alias("file_name")).write.mode("append").parquet(ledger)
    return read_loaded(spark, target)


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """Rows loaded by :func:`load_new_files`: ``file_name``, ``line_id`` and the 18 fields."""
    schema = T.StructType(
        [T.StructField("line_id", T.LongType())]
        + list(RAW_FACT_SCHEMA.fields)
        + [T.StructField("file_name", T.StringType())]
    )
    df = spark.read.schema(schema).parquet(target)
    return df.select("file_name", "line_id", *TEXT_COLUMNS)


def read_lookup_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reference lists in one table: ``list_name``, ``city`` (null for one-column lists), ``name``.

    Each list is read with its declared string columns; a list that has not
    been loaded (no files) reads as an empty table.
    """
    parts = []
    for list_name, cols in LOOKUP_COLUMNS.items():
        schema = lookup_schema(list_name)
        path = os.path.join(tables_dir, f"{list_name}.parquet")
        try:
            df = spark.read.schema(schema).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            df = spark.createDataFrame([], schema)
        city = F.col("city") if "city" in cols else F.lit(None).cast("string")
        name = F.col(cols[-1])
        parts.append(df.select(F.lit(list_name).alias("list_name"), city.alias("city"), name.alias("name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


READ_LOOKUP_LISTS_SQL = """
SELECT 'province_names' AS list_name, NULL::VARCHAR AS city, p_name AS name FROM province_names
UNION ALL SELECT 'list_985', NULL, uni_name FROM list_985
UNION ALL SELECT 'list_211', NULL, uni_name FROM list_211
UNION ALL SELECT 'province_985', city, uni_name FROM province_985
UNION ALL SELECT 'province_211', city, uni_name FROM province_211
"""


def parsed_fields_sql() -> str:
    """SQL for the 18 fields of ``line``, each under its column name."""
    return ", ".join(
        f"nullif(string_split(line, chr(9))[{i + 1}], '\\N') AS {c}" for i, c in enumerate(TEXT_COLUMNS)
    )


LOAD_PLAN_FILE_SQL = f"SELECT line_id, {parsed_fields_sql()} FROM plan_lines"

INCREMENTAL_LOAD_NEW_FILES_SQL = f"SELECT file_name, line_id, {parsed_fields_sql()} FROM plan_lines"
