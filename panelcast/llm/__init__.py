"""Operators that clean, compare, score and tokenize large text collections."""
