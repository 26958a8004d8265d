"""Preparing text corpora for language-model training.

Each module holds one operator with its general interface and a query over a folder of stored
tables. Nothing outside this package depends on it.
"""
