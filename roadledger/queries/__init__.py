"""Entry points for every job and report, each taking a Spark session and a directory of input tables.

Each query uses its own store under `spark.checkpoint.dir` and leaves the input directory unchanged. Each module
has a companion `<module>_sql` with independent DuckDB SQL implementations that the tests compare against.
"""
