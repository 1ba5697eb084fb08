"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface over DataFrames;
``queries`` applies them to the shared tables.  Nothing else in the library
imports this package.
"""
