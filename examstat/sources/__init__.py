"""Readers of raw extracts and the model store."""
