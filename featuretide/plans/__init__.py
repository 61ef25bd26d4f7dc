"""Predefined queries over a data directory, each a function of `(spark, data_dir)` that returns a DataFrame.

Queries that write tables also take an `output_dir`, which defaults to a new directory in the shared
workspace. Streaming queries process the available data, stop, and return the contents of their tables;
calling one again with the same `output_dir` resumes it.

Each module has a matching `<module>_sql.py` with equivalent DuckDB SQL, used as a reference in the tests.
"""
