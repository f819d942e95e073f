"""Corpus preprocessing for LLM training: cleaning, deduplication, scoring, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, null
text is treated as empty, rows with a null or duplicate ``doc_id`` are still processed, texts are not truncated,
extra columns are ignored regardless of name, and empty input produces empty output.
"""

from stockplan.session import register_module_by_value

register_module_by_value(__name__)
