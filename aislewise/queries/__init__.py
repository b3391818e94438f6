"""Ready-made queries: each takes a session and a warehouse folder, and runs one job or operator with the settings
in `settings`.

Beside a query `name` stands `NAME_SQL` wherever its result can be stated in SQL. That is the plainest possible
statement of the result, in DuckDB's dialect, and the tests hold the query to it.
"""
