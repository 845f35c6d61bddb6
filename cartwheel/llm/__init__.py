"""Operators that prepare text and vectors as training data for language models.

Nothing outside this subpackage imports it.  Each module holds one operator
on DataFrames and, at its end, the job that applies it to a folder of tables.
"""
