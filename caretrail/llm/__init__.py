"""Preparing text corpora for language-model training: filters, joins, mixing and token output."""
