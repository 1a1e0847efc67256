"""Readers and writers for stored tables, uploaded text files and workbooks, exports and sequenced logs."""
