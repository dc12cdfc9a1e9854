"""Reusable DataFrame transformations. They perform no file I/O of their own."""
