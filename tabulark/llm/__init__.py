"""Operators that turn raw web text into training data for language models.

Each operator reads only its documented columns, usually ``doc_id`` and ``text``, so other columns can have any name.
Null text is treated as empty, text is never truncated, and an empty input produces an empty result.
Invalid UTF-8 bytes are decoded as U+FFFD, but filters, exact comparison and archives preserve the original bytes.
Each operator documents how it handles null ids, ties and duplicate rows. ``jobs`` runs the operators on stored tables.
"""
