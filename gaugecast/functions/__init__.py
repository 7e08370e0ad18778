"""Scalar SQL expression builders.

Each function takes and returns Spark SQL strings, so it works with ``where``, ``selectExpr``, ``expr`` and
``spark.sql``, and an entire expression reaches the JVM in one call. User input and data values are never interpolated
into these strings: they are compared as column values instead.
"""
