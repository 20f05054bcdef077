"""Operators that prepare text for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
``documents`` and ``conversations`` tables of a data folder.
"""
