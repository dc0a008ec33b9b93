"""The flat rides table: CSV ingestion, reports, and migration to a normalised schema."""
