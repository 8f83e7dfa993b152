"""Operators that prepare text corpora for training language models.

Each operator takes DataFrames and the names of the columns it needs, reads whole texts, and leaves
every other column alone. Texts are processed where they lie; only short keys, counts and the texts
that really must move are shuffled.
"""
