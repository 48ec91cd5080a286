"""lotscope: Spark-native analytics for sensor data from batch manufacturing.

Every operator is a plain function over DataFrames.  Operators only build a
logical plan; Spark decides how to run it.  Work that one batch (or one step)
would otherwise pile into a single task is split by range partitioning, so a
batch holding a third of all readings still spreads over many tasks.

Sub-packages:

* ``sources``   -- reading and writing tables: readings, CSV exports, the
                   segment event log.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- the analyses: profiling, filters, positions, curves,
                   deviations, statistics, features, decomposition,
                   clustering and models.
* ``plans``     -- named jobs that read the tables under one folder and run
                   one analysis end to end.
* ``streaming`` -- incremental versions of ingest, catalog and trend jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
