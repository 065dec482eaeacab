"""Where tables go: a path-based table store, catalog publishing and JSON export."""
