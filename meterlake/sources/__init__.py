"""Data sources and storage: feeds, tables and lake layers."""
