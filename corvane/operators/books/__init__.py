"""Sentence splitting, tokenisation and named entity recognition for books stored line by line."""
