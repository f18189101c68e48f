"""Preparation of training text for language models.

Each module holds one operation over a table of documents or vectors: removing
exact and near copies, mixing sources, finding licences and personal data,
scoring text, and packing token sequences.  ``queries`` applies them to landed
tables.
"""
