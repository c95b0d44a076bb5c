"""Operators that prepare training text: chat formatting, filters, de-duplication, mixing, packing.

Each module holds one operator with its own general interface; ``jobs`` applies them to
the tables of a data folder.
"""
