"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, conversations or
web captures.  Nothing else in the library depends on this package.
"""
