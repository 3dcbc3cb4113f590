"""Reading raw feeds, staging snapshots, CSV import and export."""
