"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface and, in :mod:`livegate.llm.jobs`,
a thin named job that reads its tables and returns a digest of the operator's result.
"""
