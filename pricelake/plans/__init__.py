"""Layer builds composed from operators: bronze loads, silver, gold and alerts."""
