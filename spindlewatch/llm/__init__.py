"""Operators that prepare a text corpus for training a language model.

They accept any DataFrame with ``doc_id`` and ``text`` columns. The rest of the library does not
depend on this package.
"""
