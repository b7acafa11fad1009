"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents; ``queries`` applies
them to the tables of a folder.  Functions that run inside tasks work on one
Arrow batch at a time, so memory follows the batch and not the table.
"""
