"""Predefined pipelines. Each takes a session and a directory of raw tables, and returns its result.

Pipelines that write tables use a new scratch warehouse, so production tables are never modified.
Where a result can be expressed in SQL, an adjacent constant holds a DuckDB reference query,
written for clarity rather than speed. The tests compare each pipeline with its reference query.
"""
