"""Preparing text for language-model training: filters, near copies, repeats, secrets, scores."""
