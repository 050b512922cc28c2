"""Operators that prepare text for language-model training.

Each module holds one operator over a DataFrame of texts; ``queries`` applies them
to a folder of tables.  Nothing outside this package imports it.
"""
