"""Operators that prepare web documents for language-model training."""
