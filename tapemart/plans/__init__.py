"""Table models for the bronze, silver and gold layers, defined as DataFrame transformations."""
