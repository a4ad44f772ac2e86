"""Build and incrementally update the documents of the course catalog and the job-role index."""
