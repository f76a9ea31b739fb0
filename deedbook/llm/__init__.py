"""Corpus preparation for language model training: filtering, deduplication and tokenization.

Nothing else in the library imports this subpackage. Its operators read a table of documents with
``doc_id`` (long) and ``text`` columns, and share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Rows are never merged: null IDs, duplicate IDs and duplicate rows each get their own result.
- Operators that add columns overwrite input columns of the same name. All others select only
  the columns they need, so extra columns cannot cause conflicts.
- Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""
