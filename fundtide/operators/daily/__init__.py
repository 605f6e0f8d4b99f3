"""Operators on daily fund data.

*Lines* are raw spreadsheet rows with standard column names, unparsed string values, and their
source file and row number. The *history* is the cleaned, deduplicated table, with one row per fund
code, trade date and fund name.
"""
