"""Entity resolution jobs for return reasons, accounts and files."""
