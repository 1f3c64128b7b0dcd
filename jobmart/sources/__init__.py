"""I/O for tables, zones, saved pages, hand-off files and the shared workspace."""
