"""The ride star schema: seven dimensions, a fact table with one row per trip, and the loads that populate them."""
