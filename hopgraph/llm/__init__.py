"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Nothing else in the library depends on this subpackage.
"""
