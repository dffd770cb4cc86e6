"""Whole jobs: each reads named tables from a folder and returns one result.

Every job takes ``(spark, folder)`` and returns a lazy DataFrame, so callers
decide whether to write, count or inspect it.
"""
