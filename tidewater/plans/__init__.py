"""The named jobs: each is a function ``(spark, data_dir) -> DataFrame`` over the
tables in ``data_dir``; run one with ``python -m tidewater run <module>.<job> <data_dir>``."""
