"""Ready-to-run jobs of ``(spark, tables_dir, **params)``, grouped by area; DuckDB statements
stating their results sit beside them where one can."""
