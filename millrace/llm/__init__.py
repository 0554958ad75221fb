"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames with a text column; ``queries`` applies them
to a folder of tables. Nothing else in the library imports this package.
"""
