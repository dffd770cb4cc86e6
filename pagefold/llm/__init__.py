"""Operators for preparing text and vectors as training data.

Every operator takes DataFrames and returns DataFrames; :mod:`pagefold.llm.jobs`
applies them to the tables of a folder. Columns an operator does not read are
ignored, so extra columns never clash with its own.
"""
