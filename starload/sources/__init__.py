"""Readers and writers: staged tables, landing CSV text, warehouse tables and JDBC."""
