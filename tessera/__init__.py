"""tessera: spatial, space-time and relational analytics as Spark DataFrame jobs.

Subpackages:

* ``functions`` - Column expressions: lenient text parsing of points, rectangles
  and wall-clock times, grid binning, statistics.
* ``sources`` - loaders that turn raw tables and CSV files into typed tables with a
  quarantine, and sinks that replace or re-lay-out stored tables.
* ``operators`` - DataFrame-in, DataFrame-out building blocks: spatial filters and
  tiled joins, the Getis-Ord Gi* pipeline, forum reports, integrity checks,
  cell-store operations, graph and model jobs.
* ``plans`` - end-to-end jobs of the form ``job(spark, tables_dir)`` that read the
  stored tables and return a result DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
