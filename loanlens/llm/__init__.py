"""Preparation of text corpora for language-model training.

Each module holds one operation on a corpus: scoring, filtering, deduplicating,
masking or mixing documents.  Nothing outside this subpackage imports it.
"""
