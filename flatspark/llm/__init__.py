"""Preparation of training text: chat formatting, filters, near-duplicate joins and mixing.

Each module holds one operator as a function from DataFrame to DataFrame. The
other packages do not import this one.
"""
