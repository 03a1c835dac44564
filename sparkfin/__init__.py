"""sparkfin: finance planning and analysis reports as Spark DataFrame jobs.

The package is laid out by role:

* ``sparkfin.functions``: column expressions (cleaning, periods, ratios, formats, formulas).
* ``sparkfin.sources``: readers and writers (tables, uploaded CSV files, snapshots, JDBC).
* ``sparkfin.operators``: DataFrame-to-DataFrame report logic, one module per domain.
* ``sparkfin.plans``: runnable jobs ``job(spark, data_dir, **params)`` that read the tables
  in ``data_dir`` and return a report DataFrame.
* ``sparkfin.streaming``: incremental jobs built on Structured Streaming.
"""

__version__ = "0.1.0"
