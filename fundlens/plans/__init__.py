"""End-to-end jobs: the change report, holdings ingest, master data and the
URL registry.  Each job has a DataFrame form (tables in, DataFrame out) and
a ``*_job(spark, tables_dir)`` form that reads the stored tables from a
folder of ``<table>.parquet`` datasets."""
