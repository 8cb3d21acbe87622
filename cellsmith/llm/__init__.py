"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface, and a thin job over a
folder of tables that returns one row per document or page.
"""
