"""Table operators: DataFrame transformations that take column names as parameters.

``by`` always lists the group or series keys and may be empty. Operators expect missing numeric values to be null; see
:func:`tabulark.operators.cleaning.null_non_finite`. Aggregations exclude rows with a null group key.
"""
