"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and the names of the columns it works on, and treats
other columns as passengers. ``queries`` holds one job per operator over a folder of tables.
"""
