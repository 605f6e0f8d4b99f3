"""Readers for daily workbooks, holdings exports and their landing tables."""
