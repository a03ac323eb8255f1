"""Row-level transformations and predicates, written as Spark SQL expressions.

Every function takes and returns SQL strings, so the same definition works in both DataFrames
(``selectExpr``, ``where``, ``expr``) and catalog views.
None of them depends on the session time zone or ANSI mode.
"""
