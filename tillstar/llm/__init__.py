"""Corpus preparation for language-model training: filtering, deduplication, tokenization, packing.

The rest of the library does not depend on this package.
"""
