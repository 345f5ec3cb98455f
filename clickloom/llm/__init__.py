"""Operators that turn a text corpus into training data for language models.

Every operator takes a DataFrame with `doc_id` and `text` and returns one row per input row, with
result columns added. All operators follow these rules:

- Other columns pass through unchanged, unless a result column of the same name overwrites them.
- Null text is treated as empty. Texts are never truncated.
- Empty input produces empty output.
- A null `doc_id` sorts last. Rows that share a `doc_id` are distinguished by their text, and
  duplicate rows get identical results.
"""
