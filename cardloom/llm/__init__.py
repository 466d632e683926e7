"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with ``doc_id`` (an integer) and ``text``, plus ``source`` where documented.
Extra columns are either ignored or passed through. If an operator adds a column whose name already exists, it
overwrites the input column. The rest of the library does not depend on this package.
"""
