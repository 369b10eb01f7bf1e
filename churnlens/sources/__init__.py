"""Reading the raw tables, ingesting them with quarantine, and the table and CSV sinks."""
