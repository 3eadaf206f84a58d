"""Consumer-facing views of the published data: family tables, schemas, values and changes.

This package operates on *published rows*: ``file_path``, ``row_no`` and ``cells``, an array of
name/value pairs in column order. This lets months with different schemas share one DataFrame.
"""
