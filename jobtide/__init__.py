"""Job-market analytics on Spark: from landed search responses to a postings table and its reports."""

__version__ = "0.1.0"
