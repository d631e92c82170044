"""tallyspark: card-statement and shared-expense ledger analytics on Apache Spark.

Subpackages:

* ``functions``  column expressions (parsing, cleaning, rounding, flags)
* ``sources``    table loading, versioned sinks and the session helper
* ``operators``  DataFrame-to-DataFrame operators (statements, feed, ledger, reports, ...)
* ``plans``      runnable jobs that read a table folder and compose operators
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
