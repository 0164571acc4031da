"""Jobs that fit models to the feed data."""
