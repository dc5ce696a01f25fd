"""Scalar expression helpers.

Most take and return Spark SQL strings, so that a wide projection reaches the JVM in one
``selectExpr`` call instead of several calls per column.
"""
