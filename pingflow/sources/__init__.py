"""Reading landed files and tables: the landing stream, table streams and snapshots."""
