"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames; ``queries`` applies each one, with
production parameters, to the tables of one folder.
"""
