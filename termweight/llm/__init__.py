"""Preparing text for language-model training: one module per operator, each a DataFrame job."""
