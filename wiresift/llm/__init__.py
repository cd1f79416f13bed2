"""Operators that prepare a text corpus for training language models.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, each
returns every input row with its output columns added. Input columns with the same name are replaced
and all others pass through. Nothing else in the library depends on this package.
"""
