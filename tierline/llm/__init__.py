"""Operators that prepare large text corpora for training language models.

Each module holds one operator with its own interface over DataFrames;
``queries`` applies them with production settings to the standard tables.
"""
