"""Operators that turn a raw document table into training data.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and whatever other columns it has). Operators never change the input rows; they
return decisions, rewritten text or encoded ids beside the document's id.
"""
