"""Operators that prepare text corpora for language-model training.

Unless documented otherwise, operators read only `doc_id` and `text` from a documents table and
treat null text as an empty string. Nothing else in the library depends on this package.
"""
