"""Preparing text corpora for language-model training: screening, de-duplication, counting, packing."""
