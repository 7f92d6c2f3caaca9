"""Readers for the export tables and text files, and the report/table sinks."""
