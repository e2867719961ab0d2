"""Spark SQL expressions for the shop's domain logic.

Helpers take and return SQL expression strings for use in ``selectExpr``, ``where`` or ``named_columns``. They use only
built-in functions, so they run in the JVM, and none of them depends on the session time zone.
"""
