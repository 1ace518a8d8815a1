"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators expect documents with ``doc_id``
and ``text`` columns, or vectors with ``vec_id`` and ``embedding`` columns, and follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Other columns pass through, except that an output column replaces any column of the same name.
- Operators that compare rows treat rows with the same id as a single row, and exclude rows with a
  null id from comparisons. All other operators process each row independently.
- Empty input produces empty output.
"""
