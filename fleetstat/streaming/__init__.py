"""Structured Streaming versions of the rental tables.

Rental files land in a folder over time; each job reads that folder as a
file stream, keeps its progress and aggregate state in a checkpoint folder,
and publishes results batch by batch into tables of changes
(``sources.changes``), so a stop at any point neither loses nor double
counts a row.
"""
