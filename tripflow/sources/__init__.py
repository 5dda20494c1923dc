"""Readers and writers of raw and processed trip files, and the catalog."""
