"""Store analytics. Each job is a function `(spark, source, ...) -> DataFrame` that never modifies store tables."""
