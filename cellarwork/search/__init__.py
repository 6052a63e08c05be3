"""Cosine similarity search over sparse vectors."""
