"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents (``doc_id``, ``text``,
``source``, ``lang``); ``queries`` holds the ready-made questions over a
folder of Parquet tables.
"""
