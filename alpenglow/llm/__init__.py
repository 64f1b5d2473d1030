"""Operators that prepare and score text for language-model training."""
