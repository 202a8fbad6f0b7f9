"""Batch jobs that read files, update the postings table and publish reports."""
