"""Operators that prepare text corpora for training: filtering, de-duplication, mixing, packing, search.

Each module holds one operator with its own interface on DataFrames. The
functions in ``queries`` apply them to whole tables of a folder and return
compact result rows.
"""
