"""Readers and writers for raw feeds, CSV deliveries, databases, JSON exports and stored tables."""
