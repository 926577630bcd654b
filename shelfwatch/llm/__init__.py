"""Operators that prepare a text corpus for training language models.

Each module holds one operator with DataFrames in and out; ``queries`` applies
them to the tables of a folder.  Nothing else in the package imports this one.
"""
