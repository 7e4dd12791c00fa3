"""Sources and sinks: the project tables, landed JSON files and CSV export."""
