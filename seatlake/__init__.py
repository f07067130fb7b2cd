"""seatlake: university admission-plan analytics on Apache Spark.

The package loads admission-plan records (one planned intake of seats per
university, major, student province, exam track and year), cleans them and
builds seat reports with the DataFrame API: totals by province, major,
university and track, top and bottom rankings, shares of the national total,
data-quality checks, versioned record merges, streaming loads and sketches.

Layout:

* ``functions`` - column expressions (seat parsing, text cleaning).
* ``sources``   - readers and writers: table folders, delimited text, lookup
  lists, JDBC, report files and stored tables.
* ``operators`` - reusable DataFrame -> DataFrame building blocks.
* ``plans``     - the reports themselves and the jobs that run them.
* ``streaming`` - Structured Streaming jobs over arriving records and lines.
"""

from seatlake.schema import FACT_COLUMNS, TEXT_COLUMNS

__all__ = ["FACT_COLUMNS", "TEXT_COLUMNS"]
