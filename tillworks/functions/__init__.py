"""Scalar and aggregate expressions composed entirely of Spark built-in functions.

`parsing`, `json_values` and `numbers` return SQL expression strings. These are nested and applied to entire
schemas in every micro-batch, where building the same expressions with the Column API would take
seconds. The other modules return `Column` objects.
"""
