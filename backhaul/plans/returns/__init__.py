"""Reports on which orders are returned, when and why."""
