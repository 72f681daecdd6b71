"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables.

A job reads the tables it needs with their declared schemas, builds one lazy plan
and returns it as a DataFrame. Jobs whose result is a maintained table also write it
(replacing the previous version) under the session's table root; see
``planktide.operators.sinks``.

Beside the job modules, ``<job>.sql`` files state in DuckDB SQL what some jobs
return; see ``planktide.reference_sql``.
"""
