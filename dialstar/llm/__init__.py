"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Each module defines one DataFrame operator, followed by a job that applies it to a directory of
tables. Documents are rows with ``doc_id`` and ``text`` columns; null text is always treated as
an empty string. Nothing else in the library depends on this package.
"""
