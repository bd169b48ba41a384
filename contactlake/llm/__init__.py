"""Preparing text corpora for language-model training.

Each module holds one operator and the jobs that apply it to a whole table.
Nothing outside this subpackage imports it.
"""
