"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface, and a thin function of ``(spark, root)`` that applies it to
the tables under ``root``.
"""
