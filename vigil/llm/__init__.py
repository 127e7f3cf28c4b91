"""Operators for preparing language-model training data.

Each module holds one operator with a general interface, and the job that applies it to a
folder of Parquet tables.
"""
