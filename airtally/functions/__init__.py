"""Column expressions shared by all jobs. They do not depend on the session time zone or use Python UDFs."""
