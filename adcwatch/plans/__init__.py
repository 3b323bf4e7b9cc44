"""End-to-end jobs.  Each takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame; writing jobs also write tables below the
session's shared checkpoint folder and return what they read back.

Reference SQL constants (``*_SQL``) beside a job state the same result in DuckDB SQL over views
named after the tables; the tests compare each job with them.
"""
