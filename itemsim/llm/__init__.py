"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and mixing.

Operators take documents as a DataFrame with an integer `doc_id` and a `text` column. They all follow these rules:

- Null text is treated as empty, and text of any length is processed without truncation.
- Empty input produces an empty result with the usual schema.
- An operator that adds columns overwrites existing columns of the same name and preserves all others.
- Results depend only on the input rows, not on their order or partitioning.
"""
