"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface and, at its end, the job that applies
the operator to the tables of a folder: ``(spark, folder) -> DataFrame``.
"""
