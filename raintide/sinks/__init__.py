"""Writers for day-partitioned tables, CSV exports and text files."""
