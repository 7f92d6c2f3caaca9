"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that runs it over a folder of
tables; ``common`` has what they share. Nothing outside this package
imports it.
"""
