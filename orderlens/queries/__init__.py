"""Entry points that run each report and job on a folder of input tables, with the signature ``(spark, data_dir)``.

Jobs write to a temporary folder that is removed when the application exits, so running one here never modifies
real tables. To persist the output, call the job directly with a folder, or use ``python -m orderlens``.

Queries that can be expressed in plain SQL have a reference implementation alongside them as ``<NAME>_SQL``, in
DuckDB's dialect. The tests compare each query's result with its reference SQL.
"""
