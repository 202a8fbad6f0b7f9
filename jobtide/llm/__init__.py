"""Text corpus preparation for language model training: filtering, deduplication, formatting and packing.

Nothing else in jobtide depends on this package.
"""
