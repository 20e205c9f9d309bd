"""Row-level logic as Spark SQL expression strings, for ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``.

A SQL string is sent to the JVM in a single call regardless of its size, and works in both batch and streaming plans.
"""
