"""jobsift: Spark jobs that curate job postings from stored board feeds, pages and crawl logs."""

__version__ = "0.1.0"
