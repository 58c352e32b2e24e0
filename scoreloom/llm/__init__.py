"""Text preprocessing for LLM training: cleaning, deduplication, filtering and tokenization.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in the
library depends on this package.

Every operator processes texts without truncation and returns an empty result for empty input. Extra
columns may have any name: operators that compute metrics ignore them, and filters preserve them.
"""
