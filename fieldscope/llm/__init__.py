"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` holds the
ready-made jobs that read a folder of tables (``documents``, ``benchmark``)
and return one summary row per document.
"""
