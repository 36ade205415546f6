"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this subpackage. Unless documented otherwise, an operator reads
the columns `doc_id`, `text` and `source`, treats null text as an empty string, and overwrites any
input column with the same name as an output column. When text is split into words or tokens,
invalid UTF-8 bytes are treated as the Unicode replacement character.
"""
