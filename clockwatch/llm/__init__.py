"""Operators that turn a table of documents into language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables.  Nothing else in the library depends on this package.
"""
