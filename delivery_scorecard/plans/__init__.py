"""End-to-end jobs: extracts, scorecards, reports, data-quality checks and table maintenance."""
