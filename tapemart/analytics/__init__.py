"""Analyses of prices, filings, ratings and issuers, built on the silver and gold tables."""
