"""Models trained on filings and prices. Each is fitted on the cluster and persisted as a table."""
