"""Writers for tables, reports and extracted files."""
