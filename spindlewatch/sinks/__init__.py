"""Writers for CSV reports, stored tables and file trees."""
