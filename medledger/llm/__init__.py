"""Preparing text corpora for training language models.

Every module holds one operator as a function from DataFrame to DataFrame;
``jobs`` applies them to the tables of a data folder.
"""
