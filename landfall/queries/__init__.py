"""Predefined jobs that run on a data directory, each a function of ``(spark, data_dir)``.

Jobs that write data use a new lake under ``spark.checkpoint.dir`` with isolated namespaces, and
return the data read back from it. ``sql/`` has independent DuckDB SQL equivalents of most jobs.
"""
