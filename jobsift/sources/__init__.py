"""Readers and flatteners of stored inputs: tables, board feeds, posting pages, result links."""
