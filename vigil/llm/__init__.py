"""Operators that prepare text and vectors for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole
tables of a folder. Modules that run Python in tasks need this package on the
workers' path (``--py-files`` on a cluster).
"""
