"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise, all operators follow these rules:

- Each input row produces one output row, with its other columns unchanged. A result column
  overwrites any input column of the same name. Empty input produces an empty result.
- Null text is treated as empty, and texts are never truncated.
- Rows that share a `doc_id` are treated as one document, not as duplicates of each other. Rows with
  a null id are not compared with other documents.
- Ties between documents are broken by the smallest `doc_id`.
"""
