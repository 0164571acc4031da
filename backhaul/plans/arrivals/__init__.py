"""Reports on the files in the landing buckets."""
