"""Operators that turn crawled text into training data for language models.

Nothing else in the library imports this package.
"""
