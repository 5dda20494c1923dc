"""Whole pipelines and the table-reading jobs built on them."""
