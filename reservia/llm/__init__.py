"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes any table of texts; ``queries``
applies them to the tables of a data folder.
"""
