"""Alerts and reports for join job runs and the workflow that orchestrates them."""
