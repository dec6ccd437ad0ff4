"""Composed jobs and the named queries built from the operators.

Every query function takes ``(spark, folder)`` where ``folder`` holds the
landed tables as ``<name>.parquet``; run parameters default to the ones
documented on each function and can be passed as keyword arguments.
"""
