"""Constraints, validated loading, views and maintenance for the operational ride database."""
