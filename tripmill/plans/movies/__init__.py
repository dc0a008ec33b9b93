"""Pipeline that transforms logged movie API responses into a raw JSON layer, a star schema and reports."""
