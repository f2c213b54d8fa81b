"""The named queries. Each is a function of ``(spark, tables_dir)`` that reads
the tables it needs from ``{tables_dir}/{name}.parquet`` and returns a
DataFrame; optional keyword parameters narrow or tune the answer."""
