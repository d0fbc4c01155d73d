"""Operators that prepare text, page, chat and vector tables for model training."""
