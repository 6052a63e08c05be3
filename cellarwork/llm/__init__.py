"""Operators that turn a web corpus into training data for language models.

Nothing else in the library depends on this subpackage. Each operator takes the names of its input
columns and returns the ID with its own output columns, which avoids column name collisions.
"""
