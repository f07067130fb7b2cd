"""Reusable DataFrame operators. They take column names and know nothing about admissions."""
