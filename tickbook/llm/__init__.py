"""Preparation of training text: document filters, de-duplication, scans and packing.

Every module holds one operator over a table of documents; ``jobs`` applies
each to a folder of tables.  Nothing outside this subpackage imports it.
"""
