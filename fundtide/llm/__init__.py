"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless an operator
documents otherwise:

* Null text is treated as empty, and text is never truncated, regardless of length.
* Each input row produces one output row, so duplicates are preserved. Ids may be null.
* Empty input produces an empty result with the usual schema.
* Extra columns are ignored, whatever their names. Filters pass them through unchanged.
"""
