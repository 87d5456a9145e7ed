"""Readers: files, JDBC databases and seeded synthetic data."""
