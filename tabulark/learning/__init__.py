"""Feature preparation, classifiers, model selection, explainability and persistence.

Training DataFrames have ``features`` (an array of doubles), ``label`` (a zero-based class index) and, with class
balancing, ``row_weight``. Every fitted classifier has ``score(df)``, which adds ``probabilities`` and ``prediction``.
"""
