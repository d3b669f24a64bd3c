"""Jobs and reports, each exposed as a function of (spark, data_dir) that returns a DataFrame.

`data_dir` contains the tables listed in `jobledger.schemas.TABLES` and is never modified. Jobs that
write output use a new directory under `spark.checkpoint.dir` and read their result back from it.

Where a result can be expressed in plain SQL, a `*_SQL` constant next to the function holds the
DuckDB reference query. It is written independently of the Spark plan, and the tests compare the two.
"""
