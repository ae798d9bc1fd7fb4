"""Sources and sinks: spreadsheet exports, CSV, code lists and stored tables."""
