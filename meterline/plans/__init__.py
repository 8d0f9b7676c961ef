"""The queries a user runs: each is a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` is a folder of input tables (``<name>.parquet``); the fact, report and summary
queries also accept a :class:`meterline.warehouse.tables.Warehouse`, whose stored typed fact and
dimensions they then read.
"""
