"""Readers and writers: table folders, delimited text, lists, JDBC and stored tables."""
from seatlake.sources.tables import read_admissions, read_plan_lines, read_table

__all__ = [ "read_admissions", "read_plan_lines", "read_table"]
