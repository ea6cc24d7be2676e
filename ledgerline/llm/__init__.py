"""Operators for preparing text corpora: filtering, de-duplication, search and tokens."""
