"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a folder. Code that runs in Python workers is shipped with the job,
so executors need no copy of this package.
"""
