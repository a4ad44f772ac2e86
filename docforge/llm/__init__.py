"""Text corpus preprocessing for language model training.

Each module implements one operator, and ``jobs`` applies them to a directory of Parquet tables. Unless its
docstring says otherwise, every operator handles edge cases as follows:

- Null text is treated as an empty string, and input text is never truncated.
- Rows with a null id are dropped because they cannot be identified in the output.
- Duplicate input rows produce duplicate output rows.
- An empty table produces an empty result with the usual schema.
- Only the specified columns are read, so other input columns cannot collide with generated ones.
"""
