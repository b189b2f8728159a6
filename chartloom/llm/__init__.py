"""Prepare web text for language model training: archives, extraction, filters, scans, deduplication and packing."""
