"""Jobs that keep stored tables up to date, from individual loads to full warehouse runs."""
