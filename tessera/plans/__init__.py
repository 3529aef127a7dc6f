"""End-to-end jobs ``job(spark, tables_dir)`` over the stored tables.

Each job reads the Parquet tables of ``tables_dir`` (``<name>.parquet``) and
returns a DataFrame.  Jobs whose purpose is to store something write it under
a fresh folder of the session's shared work folder (``spark.checkpoint.dir``)
and return what they stored, read back.

Many jobs carry a DuckDB SQL text of the same result (``*_SQL`` constants),
written from the plain definition - all pairs, brute-force neighbourhoods - so
that it is an independent statement of what the job computes.  The tests run
both and compare.
"""
