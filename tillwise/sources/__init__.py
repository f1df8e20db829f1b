"""Reading raw exports, writing and reading CSV exports, and catalog tables."""
