"""Operators that prepare text and vector corpora for training language models.

Each module holds one operator with its own general interface; ``jobs`` wires
them to a folder of tables.  Nothing outside this subpackage imports it.
"""
