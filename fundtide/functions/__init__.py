"""Column expression builders.

Each function takes and returns Spark SQL strings, so results can be nested and passed directly to
`selectExpr`, `where` or `F.expr`. All expressions run in the JVM, with or without ANSI mode.
"""
