"""Audits of trip data and object store listings that go beyond the standard quality checks."""
