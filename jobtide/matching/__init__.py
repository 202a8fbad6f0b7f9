"""Entity resolution for postings, employers, titles and places."""
