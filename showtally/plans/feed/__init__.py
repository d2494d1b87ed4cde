"""Status and data quality queries for the point-of-sale feed and the manually maintained reference tables."""
