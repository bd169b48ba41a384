"""Readers and writers: landing, files, regulator CSVs, serving tables, synthetic tables."""
