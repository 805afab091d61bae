"""One entry point per published query.

Each function takes ``(spark, data_dir)`` - the folder that holds the feed
tables as ``<name>.parquet`` - plus optional parameters, sets the session to
UTC, and returns a DataFrame.  Jobs that publish files write below the
session's shared checkpoint folder and return what they read back.
"""
