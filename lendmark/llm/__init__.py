"""Operators that turn a raw text corpus into training data for language models.

Each operator takes and returns DataFrames and reads only its documented columns, so extra columns
never cause name conflicts. ``queries`` applies the operators to a directory of tables. Nothing else
in the library depends on this package.
"""
