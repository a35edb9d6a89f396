"""Text corpus preprocessing for language model training.

Most operators take a documents DataFrame with a bigint `doc_id` and a string `text`. `queries.py`
applies each operator to a whole table. Nothing else in the library depends on this package.
"""
