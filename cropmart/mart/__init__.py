"""Build and load logic for the star schema, plus the views, reports and lookups on top of it."""
