"""Jobs and reports exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the read-only input tables. Jobs write to a temporary workspace in the shared
checkpoint directory and read their results back from it. To use a persistent workspace, call the
plans and streams directly or use the CLI.
"""
