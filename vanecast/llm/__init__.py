"""Text corpus preparation for language-model training: filtering, deduplication, tokenization and sharding.

This package is optional; nothing else in the library imports it.
"""
