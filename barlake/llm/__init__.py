"""Operators for preparing text corpora: cleaning, de-duplication, tokenising, packing, archives and vector search."""
