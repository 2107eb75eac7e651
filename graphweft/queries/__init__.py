"""Predefined queries over a directory of the input tables defined in `graphweft.sources.tables`.

Each query is a function of (spark, data_dir) that returns a DataFrame; all other arguments are optional.
Queries that write tables accept a `store_path`, which defaults to a new scratch directory. The `*_sql`
modules contain the equivalent DuckDB SQL, and the tests compare the results of the two.
"""
