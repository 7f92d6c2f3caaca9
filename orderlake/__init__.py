"""orderlake: cleaning and reporting on raw sales-order CSV exports with Spark.

The package is layered:

* ``orderlake.functions``  -- Column-expression builders (CSV field split, text
  folding, date/amount parsing, item-list parsing). Pure JVM expressions.
* ``orderlake.sources``    -- readers for the export tables and text files, and
  the CSV report / Parquet table sinks.
* ``orderlake.operators``  -- ``DataFrame -> DataFrame`` building blocks
  (line outcomes, clean orders, order versions, reports, items, customers ...).
* ``orderlake.plans``      -- end-to-end jobs, one function per named query,
  each taking ``(spark, tables_dir)`` and returning a lazy DataFrame.
* ``orderlake.streaming``  -- Structured Streaming jobs over arriving export files.
"""

__version__ = "0.1.0"
