"""Structured Streaming jobs over export files as they land.

Export files land in a folder as Parquet files of ``export_file, line_no,
line`` rows, one file per export. Every job keeps its progress in a
checkpoint folder; outputs are written per micro-batch id with overwrite,
so a batch replayed after a failure replaces its own earlier attempt and
nothing is counted twice.
"""
