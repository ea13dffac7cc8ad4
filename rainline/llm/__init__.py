"""Operators that turn a corpus of documents and conversations into training data.

Each module holds one operator with its own interface; ``jobs`` applies them to a folder
of tables. ``id_col`` names a unique integer column; rows that repeat an id are separate
documents that share its outcome.
"""
