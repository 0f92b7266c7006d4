"""CSV and Parquet readers for trip data, and atomic writers for job outputs."""
