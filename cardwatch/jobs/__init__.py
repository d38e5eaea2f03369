"""Runnable jobs: each takes a session and the folder of raw input tables and returns a DataFrame.

The ``*_SQL`` constants beside some jobs state the same result in plain SQL
over the raw tables (registered as views under their names); the test suite
runs them in DuckDB and compares.
"""
