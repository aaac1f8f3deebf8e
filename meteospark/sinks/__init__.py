"""Writers for CSV files and for tables that are overwritten or updated in place."""
