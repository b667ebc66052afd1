"""Reports, summaries and models over the stored tables."""
