"""Data sources and sinks: tables, JSON responses, the web API, JDBC and the store."""
