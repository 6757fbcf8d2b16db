"""Operators that turn crawled pages and raw documents into training data for language models.

Every operator takes a DataFrame and the names of its input columns, and handles edge cases the
same way:

- Null text is treated as empty. A null id is treated like any other id, and ids need not be unique.
- Reports have one row per input row; an empty input produces an empty report with the same schema.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Texts are never truncated, regardless of length.

Nothing else in the library imports this package.
"""
