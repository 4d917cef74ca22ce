"""Preparing text corpora for language-model training.

Each module is one operator on DataFrames; ``jobs`` holds ready-made jobs over
a folder of tables with the standard parameters.  Nothing else in the library
imports this package.
"""
