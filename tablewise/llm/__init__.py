"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames and works on documents identified by
``doc_id`` (or vectors, pages) of any number.  Each module holds one operator, the
query that applies it to a folder of tables, and its reference SQL where SQL can state
the result.
"""
