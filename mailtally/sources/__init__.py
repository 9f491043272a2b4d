"""Readers, writers and table storage. Locations are Hadoop paths or URIs of any scheme."""
