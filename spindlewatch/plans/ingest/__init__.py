"""Ingestion of raw files and archives into stored tables, and exports from those tables."""
