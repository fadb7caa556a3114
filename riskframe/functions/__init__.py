"""Column-level helpers. Most return Spark SQL expression strings for `selectExpr`, `where` or `expr`."""
