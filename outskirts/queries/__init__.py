"""Predefined queries over a directory of the standard tables.

Every query takes ``(spark, data_dir)``. Each query module has a matching ``*_sql`` module with equivalent
DuckDB SQL, which the tests use as a reference implementation.
"""
