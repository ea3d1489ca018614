"""Every job and analysis as a function of a session and a data folder.

The folder holds the input tables as ``<name>.parquet``. A query that writes does so in a new
workspace and returns what it reads back from there. Beside each query whose result is fixed stands
a DuckDB statement, ``<NAME>_SQL``, that defines the same result in the plainest way; the tests
compare the two.
"""
