"""Predefined queries over a folder of Parquet tables. Each takes `(spark, folder)`.

Queries run the operators and jobs with their default settings. Those that write files also accept an
`output` folder, where they overwrite previous output or resume their stream. If it is omitted, they
write to a new path in the shared folder and log that path. Most modules have a companion `_sql`
module that computes the same results in DuckDB SQL, as an independent reference for tests.
"""
