"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface, and a thin function of
``(spark, folder)`` that applies it to the whole table it is meant for. Nothing else in the
library imports this subpackage.
"""
