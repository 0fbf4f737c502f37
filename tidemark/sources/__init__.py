"""Reading raw tables and seeds, discovering catalog tables, and writing results."""
