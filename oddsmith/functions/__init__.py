"""Builders for scalar Spark SQL expression strings.

Each function takes SQL expressions (including plain column names) and returns an expression for
``selectExpr``, ``where`` or ``pyspark.sql.functions.expr``. A SQL string of any size needs only one
JVM call, whereas a ``Column`` tree needs several calls per node.
"""
