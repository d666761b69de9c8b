"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name. Null text is
treated as an empty string. Rows with the same ``doc_id`` are assumed to be duplicates, and a row with a null
``doc_id`` still counts as a document.
"""
