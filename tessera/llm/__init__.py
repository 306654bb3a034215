"""Operators for building language-model training corpora.

Each module holds one operator over DataFrames; :mod:`tessera.llm.jobs` applies
them to the stored tables. Nothing outside this package depends on it.
"""
