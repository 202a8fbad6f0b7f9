"""Models trained on the postings and the search feed."""
