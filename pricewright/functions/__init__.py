"""Row-level and aggregate formulas as Spark SQL expression strings.

Each function takes column names or expressions and returns an expression. SQL strings can be nested
in lambda functions, work in both ``selectExpr`` and ``spark.sql``, and need only one JVM call
regardless of formula length.
"""
