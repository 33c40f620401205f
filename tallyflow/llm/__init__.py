"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
They all follow these conventions and document any additional behavior individually:

- Every row is a document, even if its ``doc_id`` is null or duplicated. Where order matters, null
  ids sort last and rows with the same id are ordered by a hash of their text.
- Null text is treated as empty. Text is never truncated, regardless of length.
- Reports ignore all other columns. Filters pass them through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
