"""Jobs that serve the published snapshot: catalog registration, SQL, previews and exports."""
