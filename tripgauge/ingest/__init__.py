"""Raw trip ingestion: parsing, row-level validation, quality gates and data quality metrics."""
