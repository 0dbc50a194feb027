"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator that works on any DataFrame with the columns it
names; ``jobs`` applies them to the stored tables of one folder.
"""
