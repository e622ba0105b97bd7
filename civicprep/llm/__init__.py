"""Operators that turn a text corpus into training data for language models.

They read ``documents`` (``doc_id``, ``text``, ``source``), ``labels``, ``embeddings`` and ``conversations``.
This package uses the library's shared helpers; nothing else in the library depends on it.
"""
