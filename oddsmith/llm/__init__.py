"""Text preprocessing for LLMs: filtering, deduplication, scoring, source mixing and tokenization.

Operators take DataFrames with ``doc_id`` and ``text`` columns, or ``page_id`` and ``url`` columns.
They select only the columns they need, so extra columns never collide with their output. Empty
input produces empty output. A *word* is a run of characters other than space and U+0009 to U+000D.
"""
