"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents: a general function
over any DataFrame, and a job that applies it to the ``documents`` table of a
folder.  Nothing outside this package imports it.
"""
