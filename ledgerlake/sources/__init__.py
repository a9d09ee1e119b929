"""Sources and sinks: warehouse tables, landing CSV files, JDBC databases, seeded stand-in data."""
