"""Record sources: catalog tables, SQL queries and JSON Lines feeds."""
