"""Read-only queries. Each takes `(spark, data_dir, settings)` and passes input tables to operators.

Each module has a companion `*_sql` module with equivalent DuckDB SQL, used as a reference in tests.
"""
