"""Reports and models on the operational tables: drivers, trips, passengers and their histories."""
