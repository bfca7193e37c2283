"""Corpus preparation for language model training: filtering, deduplication, decontamination and packing.

Nothing else in the library depends on this package. See ``README.md`` in this directory for an overview.
"""
