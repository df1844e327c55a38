"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

Operators take documents with an integer ``doc_id`` column and a ``text`` column. See ``README.md`` in this directory
for details. Nothing else in the library depends on this package.
"""
