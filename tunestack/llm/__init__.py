"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of texts; ``queries`` applies
them to a folder of landed tables with production parameters.
"""
