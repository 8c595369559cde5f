"""Spark SQL expression builders.

Each function takes column names or SQL fragments and returns a SQL string, so expressions can be composed and
passed directly to ``selectExpr`` or ``where``. All expressions are evaluated in the JVM.
"""
