"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface and, at its end, a
function of (spark, folder) that applies it to the folder's tables.
"""
