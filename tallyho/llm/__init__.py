"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions on DataFrames or columns, and the job that
applies it to the raw tables under a root folder.
"""
