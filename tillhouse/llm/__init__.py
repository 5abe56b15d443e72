"""Text preprocessing for LLM training: filtering, deduplication, data mixing and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. They read
only the columns they specify, so there are no restrictions on other column names.
"""
