"""DataFrame-to-DataFrame transformations.

`daily` processes daily fund metrics and `holdings` processes client balances. The top-level
modules in this package provide the building blocks shared by both.
"""
