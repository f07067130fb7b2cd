"""The admission-plan reports and the jobs that load, store and publish them.

* ``reports``    - national seat reports (by province, major, university, track, list share).
* ``locations``  - reports over university locations, Double First-Class lists and candidates.
* ``breakdowns`` - seat breakdowns by province, track, year, level, category and university.
* ``quality``    - cleaning, profiles, quarantine, duplicates, versions and name conflicts.
* ``loading``    - raw plan lines and files into the fact; reference lists.
* ``approx``     - sketch-based estimates.
* ``insights``   - forecasts, track inference and province clusters.
* ``publish``    - the reporting run (stored tables, database export) and file-to-report pipeline.
* ``transfer``   - JDBC import and export.
* ``jobs``       - every job as ``(spark, tables_dir) -> DataFrame`` over a table folder.
"""
