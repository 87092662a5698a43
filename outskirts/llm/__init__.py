"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this subpackage. Unless documented otherwise, an operator reads only the columns
it names, so extra columns cannot collide with its internal ones; null text is treated as empty; texts are never
truncated; and empty input produces empty output.
"""
