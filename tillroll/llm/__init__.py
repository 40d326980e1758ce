"""Operators that prepare web and document text for training language models.

Each module holds one operator as functions of DataFrames; ``queries`` applies them
to the tables of a data folder.
"""
