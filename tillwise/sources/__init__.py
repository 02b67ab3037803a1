"""I/O for input tables, CSV files, till exports, persisted results and temporary storage."""
