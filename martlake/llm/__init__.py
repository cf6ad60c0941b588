"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or vectors); ``queries`` applies
the operators to whole tables with production parameters. Nothing outside this package
imports it.
"""
