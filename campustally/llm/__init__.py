"""Prepare a text corpus for language model training: filter, deduplicate, encode and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Unless documented otherwise, these conventions apply:

- Null text is treated as an empty string, and text is never truncated.
- A *word* is a maximal run of characters other than the space and U+0009 to U+000D.
- Operators that add columns preserve all rows and all other columns. An existing column with the
  same name as an output column is replaced.
- Documents are ordered by ``doc_id``, nulls last. Rows with the same id but different text are
  distinct documents, ordered by text hash. Rows with the same id and text get the same result.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
