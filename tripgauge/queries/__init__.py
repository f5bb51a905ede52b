"""Built-in queries: functions of ``(spark, data_dir)`` that return a DataFrame.

``data_dir`` contains the input tables as ``NAME.parquet``. Every query reads its tables in full
and uses the default settings. A query that runs a job publishes the output to a new folder under
``spark.checkpoint.dir`` and reads its result from there.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, wherever the result can
be expressed in SQL. The tests compare the queries against this reference SQL.
"""
