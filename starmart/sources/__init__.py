"""Declared schemas, table readers and writers, and the job work area."""
