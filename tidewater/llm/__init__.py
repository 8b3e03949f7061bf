"""Preparation of web-scale text, page and vector tables for model training.

Each module holds one operator with a general interface (any DataFrame, column
names as arguments) and, at its end, the job that applies it to a whole table
of a data folder.
"""
