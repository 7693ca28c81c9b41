"""Row-level rules as Spark SQL expressions.

Each function takes column names (or SQL expressions) and returns a SQL string, so the same
definition works in ``selectExpr``, ``where``, ``functions.expr`` and ad hoc ``spark.sql`` queries.
"""
