"""Preparing text for language-model training: filtering, deduplication, scanning and encoding of documents."""
