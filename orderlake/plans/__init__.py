"""End-to-end jobs: one function per named query.

Each takes ``(spark, tables_dir)`` -- a folder holding the Parquet tables
``order_export_lines``, ``export_files``, ``customer_roster`` and
``product_catalog`` -- and returns a lazy DataFrame.
"""
