"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation: exact vector search, URL rules, toxicity and
quality scores, near-duplicate links, fingerprints, sharding, packing, mixing
of sources, and language identification. Every operator takes and returns
DataFrames. ``jobs`` applies them to the tables of one folder.
"""
