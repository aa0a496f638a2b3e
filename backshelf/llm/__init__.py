"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or of web pages):
sharding, personal data, byte-level BPE, URL rules, repeated passages,
benchmark leaks, quality rules, licence notices, repeated lines and near
copies. ``queries`` applies each to the tables of a folder.
"""
