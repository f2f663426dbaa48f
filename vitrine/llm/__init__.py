"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to a folder of tables. Nothing
else in the library imports this package.
"""
