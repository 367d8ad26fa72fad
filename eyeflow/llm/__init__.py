"""Operators for preparing text and vector corpora for model training.

Language identification, toxicity scoring, near-duplicate and repeated-passage
removal, exact code search, sharding, packing and token files.  Each module is
one operator with a general interface; ``jobs`` applies them to the tables of
a data folder.
"""
