"""Preparing documents for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to the tables of a folder. Operators add their result columns to the columns
they are given; an input column of the same name is replaced.
"""
