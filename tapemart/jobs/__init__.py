"""Scheduled jobs that ingest feed files, then rebuild and publish the bronze, silver and gold layers."""
