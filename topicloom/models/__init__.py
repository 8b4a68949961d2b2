"""Embedding models and language-model clients that the jobs call from their tasks."""
