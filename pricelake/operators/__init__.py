"""DataFrame -> DataFrame operators over bars, silver, gold and reports."""
