"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a read-only directory of input tables (see ``sources.tables``). A query that runs a
job gives it a new output directory in the shared workspace and returns the job's output.

``sql/<query>.sql`` defines a query's expected result in plain DuckDB SQL, where SQL can express
it. The tests validate each query against this reference SQL.
"""
