"""Text corpus preparation for LLM training: filtering, deduplication, search, mixing and tokenisation."""
