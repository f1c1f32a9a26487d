"""Ready-made jobs over the project's tables.

Each public function takes ``(spark, base)`` where ``base`` is the folder holding the
tables as ``<name>.parquet`` files, and returns a DataFrame. Jobs that maintain a table
also expose an entry point taking source and target locations.
"""
