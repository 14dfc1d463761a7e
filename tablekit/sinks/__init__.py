"""Writers and written-file inventories."""
