"""Data sources and sinks: tables, stores, topics, databases and the catalog."""
