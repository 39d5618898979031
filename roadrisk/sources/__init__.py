"""Sources and sinks: typed table scans, JDBC reads, workbooks, table writes."""
