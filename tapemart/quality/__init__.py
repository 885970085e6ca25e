"""Data quality reports on source feed errors and the rows dropped or duplicated downstream as a result."""
