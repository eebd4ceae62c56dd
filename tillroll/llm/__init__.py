"""Text corpus preparation for LLM training: filtering, deduplication, privacy, tokenization and search.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise, null text is treated
as empty, null or duplicate `doc_id` values are passed through, rows are processed independently, empty input
produces empty output, and output columns overwrite input columns with the same name.

Nothing else in the library imports this package.
"""
