"""Text corpus preprocessing for language model training.

A corpus is a table with an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, operators treat null text as an empty string, replace invalid UTF-8 with U+FFFD, never
truncate text, and ignore extra columns. Nothing else in the library depends on this package.
"""
