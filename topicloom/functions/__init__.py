"""Column expressions for text, lists, LLM responses, vectors, keys and dates."""
