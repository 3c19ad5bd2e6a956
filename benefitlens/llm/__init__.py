"""Operators that prepare large text corpora for language-model training.

Each module holds one operator. Functions named ``*_table`` run an operator over
a whole table below a base folder; the other public functions take DataFrames.
Texts travel to Python in Arrow batches and are worked on as NumPy arrays, a few
megabytes at a time, so memory does not grow with the size of a partition.
"""
