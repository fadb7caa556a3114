"""Predefined queries over a directory of lending tables.

Every public function takes `(spark, data_dir)` and returns a DataFrame. Queries that write intermediate output use a
new directory under `spark.checkpoint.dir`. Each `*_sql` module holds the DuckDB reference SQL used to test the
corresponding query module.
"""
