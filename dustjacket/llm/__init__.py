"""Operators that prepare a text corpus for training a language model.

Operators read a ``text`` column and, where needed, a ``doc_id`` column. Each module documents its
algorithm and edge cases. Two rules apply to all operators:

- An operator that adds columns preserves all rows and all other columns. An input column with the
  same name as an added column is overwritten.
- Empty input produces an empty result with the usual schema.

Words, n-grams and pre-tokens are identified by 64-bit hashes unless a module says otherwise.
"""
