"""Preparing text, pages and embeddings as training data: encoding, mixing, de-duplication, search, packing."""
