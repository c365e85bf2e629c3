"""The film jobs. Every public job function takes ``(spark, tables_dir)``, where
``tables_dir`` holds the landed tables as ``<name>.parquet``, and returns a
DataFrame; functions named ``publish_*`` or ``run_*`` also write their outputs."""
