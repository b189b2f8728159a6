"""Whole jobs. Each takes a session and an input folder, writes its files and returns its result.

A job that is given no output folder writes to scratch space that lasts as long as the application.
The ``*_sql`` module beside a job states the same result in DuckDB SQL, which the tests compare it with.
"""
