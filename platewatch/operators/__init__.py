"""Page extraction, validation, ingestion, crawl accounting and report-table maintenance."""
