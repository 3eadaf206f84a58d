"""Operators that turn a table of documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- extra columns may have any name. When they are passed through, an output column overwrites
  an input column of the same name.

Nothing else in the library imports this package.
"""
