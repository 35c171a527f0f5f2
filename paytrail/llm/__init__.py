"""Operators that prepare training text for language models, one module each.

Every operator takes and returns DataFrames. ``queries`` applies them to the
standard corpus tables; nothing outside this package imports it.
"""
