"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, an operator preserves all input rows and columns and adds its output columns,
overwriting any input column of the same name.
"""
