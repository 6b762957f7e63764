"""Preparing text, conversations and vectors as training data for language models."""
