"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (or conversations) and the
job that applies it to a folder of tables: secret scans, quality rules, language-model
scoring, language identification, near-duplicate joins, tool-call formatting, source
mixing, benchmark decontamination, toxicity tagging, sharding, address filters, spelling
groups and collocations.
"""
