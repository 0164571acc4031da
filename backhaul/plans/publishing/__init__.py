"""Jobs that join the feeds and publish the snapshot."""
