"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames: toxicity grading, near-duplicate
classes, sharding, secret scanning, repeated passages, nearest neighbours,
benchmark decontamination, sequence packing, personal data, main-text
extraction, groups of similar fingerprints, loops in texts and token
alignment. ``jobs`` applies them to a folder of Parquet tables.
"""
