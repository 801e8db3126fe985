"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Rows with the same id and text count as one document, and each row receives its result.
- Rows with duplicate or null ids but different text are treated as separate documents.
- Other columns pass through, but an output column overwrites an input column of the same name.
- An empty input produces an empty output.
"""
