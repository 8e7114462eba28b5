"""Operators that turn a raw corpus into training data for language models.

Document rows have a bigint ``doc_id`` and a ``text`` column; vector rows have ``vec_id`` and ``embedding``.
Extra columns never affect an operator, regardless of name. The rest of the library does not depend on
this package. See ``README.md`` in this directory for the operators, their algorithms and their limitations.
"""
