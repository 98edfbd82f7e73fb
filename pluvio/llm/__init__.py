"""Preparing text corpora for language-model training.

Each module is one operator on DataFrames; ``queries`` applies them to the
stored tables.  Nothing else in the package depends on this subpackage.
"""
