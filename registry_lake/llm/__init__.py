"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, every operator takes rows
with an integer ``doc_id`` and a ``text``, and handles edge cases the same way:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Every row is a document, even if its ``doc_id`` is null or the row is a duplicate.
- Empty input returns an empty result with the usual schema.
- Extra columns may have any name. If an operator passes them through, its output columns overwrite those with the
  same name.
"""
