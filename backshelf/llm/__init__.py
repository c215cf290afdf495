"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. Unless stated otherwise, *documents* are a DataFrame with an
integer ``doc_id`` and a string ``text``, and null text is treated as empty. Operators that add columns overwrite
existing columns of the same name and preserve all others.
"""
