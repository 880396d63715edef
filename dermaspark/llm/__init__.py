"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``tables`` applies them
to the tables of a data folder. The rest of the package does not depend on
anything here.
"""
