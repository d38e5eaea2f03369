"""Operators that prepare text corpora for training language models.

Each module holds one operator as DataFrame functions and a job that applies it to the ``documents``,
``conversations`` or ``embeddings`` table of an input folder.
"""
