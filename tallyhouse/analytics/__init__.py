"""Read-only reports on data quality, stock, consumption, patients and the supply network."""
