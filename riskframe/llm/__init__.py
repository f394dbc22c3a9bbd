"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. Operators read only the columns they explicitly
reference, so extra columns never affect the result, regardless of their names.
"""
