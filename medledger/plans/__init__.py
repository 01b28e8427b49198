"""The warehouse jobs.

Each public function takes ``(spark, data_dir)`` plus optional parameters and
returns a DataFrame. ``data_dir`` is the folder holding the landing tables as
``<name>.parquet``.
"""
