"""Functions that take and return ``Column`` objects. Missing values are always null, never NaN."""
