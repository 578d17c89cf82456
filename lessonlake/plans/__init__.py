"""Warehouse jobs: raw logs -> detail tables -> wide tables -> reports."""

from lessonlake.reference import reference_sql, reference_sql_names

__all__ = ["reference_sql", "reference_sql_names"]
