"""Preparing text corpora for language-model training: scoring, de-duplicating, cleaning, packing.

Every operator takes and returns DataFrames. ``jobs`` applies each one to a folder of tables.
"""
