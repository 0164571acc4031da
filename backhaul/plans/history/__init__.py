"""Jobs that preserve the version and change history lost when the snapshot is overwritten."""
