"""Operators for building language-model training data from web pages and texts."""
