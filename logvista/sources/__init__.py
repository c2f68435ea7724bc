"""Sources and sinks: broker streams, geo CSV files, stored log tables, exports."""
