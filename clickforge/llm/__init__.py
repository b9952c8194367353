"""Operators that prepare text, chat and embedding tables for model training."""
