"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it.

Operators take and return DataFrames. Documents have a long ``doc_id`` and a string ``text``.
Additional columns, regardless of name, are ignored by reports and passed through unchanged by
filters. Empty input produces empty output, and text is never truncated.
"""
