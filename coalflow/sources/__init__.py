"""Table schemas, readers, JSON ingestion and export, and lake maintenance."""
