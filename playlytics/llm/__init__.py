"""Preparing text corpora for language-model training on Spark.

Each module holds one operation on a table of documents (or of web pages):
license scans, benchmark decontamination, toxicity, URL filters, exact and
near deduplication, token files, personal data, source mixing and quality.
``queries`` applies each of them to the tables of a folder.
"""
