"""Jobs: each function takes ``(spark, data_dir)``, reads the raw inputs stored in
``data_dir`` and returns one result as a lazy DataFrame.

``data_dir`` holds one Parquet input per table, named ``<table>.parquet``. Jobs that write
tables do so under the session's shared folder (``spark.checkpoint.dir``).
"""
