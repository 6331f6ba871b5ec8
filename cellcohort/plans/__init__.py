"""Named jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame; jobs with outputs also write them
under the session's checkpoint folder or a folder the caller names.
"""
