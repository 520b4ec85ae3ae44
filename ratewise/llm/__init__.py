"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator; ``queries`` applies them to the tables of a data
folder. Nothing else in the library imports this package.
"""
