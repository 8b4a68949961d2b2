"""Ready-made runs of every job and report over a folder of input tables.

Each query takes a session and the folder and returns a DataFrame. Queries that store something do so in a new
namespace or folder under the session's shared folder. The ``*_sql`` modules restate the results in DuckDB's SQL,
as plainly as possible, and the tests hold the queries to them.
"""
