"""Storage layer: table schemas, readers and the table store."""
