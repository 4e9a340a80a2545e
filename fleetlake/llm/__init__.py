"""Preparation of training text at scale: filtering, de-duplication, packing, search and output.

Each module holds one operator with a general interface (DataFrame to DataFrame) and the
job that applies it to the tables in a folder. Nothing outside this subpackage imports it.
"""
