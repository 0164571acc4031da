"""Jobs that process raw uploads, parsing each CSV file according to its own header."""
