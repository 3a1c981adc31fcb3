"""Airtally: a subscriber warehouse for telecom billing, session and customer feeds, built on PySpark."""

__version__ = "0.1.0"
