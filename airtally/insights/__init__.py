"""Reports over the staged tables for marketing, revenue assurance and network operations."""
