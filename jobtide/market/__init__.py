"""Job market reports on the stored postings, by company, role, location and time."""
