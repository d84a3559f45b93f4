"""Preparing text for language-model training: one module per operator.

Each operator takes a DataFrame of documents (or pages, or embeddings) and
returns a DataFrame; ``queries`` applies each to a whole table.
"""
