"""Turn raw documents, pages and conversations into training data for language models.

Document operators read the columns ``doc_id`` (an integer) and ``text``, and share these conventions:

- Null text is treated as an empty string, and text is processed in full regardless of length.
- Rows are keyed by both id and text, so null or duplicate ids never conflate different texts.
- Unless an operator documents otherwise, every row gets its own result, including duplicate rows.
- Other columns are ignored regardless of name; filters and text transforms pass them through unchanged.
- Empty input produces an empty result with the usual output schema.
"""
