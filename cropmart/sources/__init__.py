"""Ingestion from the three open-data services: plan requests, fetch them, and parse saved responses into raw rows."""
