"""Declared table schemas, table and stream readers, and the shared folder."""
