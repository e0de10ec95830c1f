"""Table schemas and readers, vendor delivery routing and landing, catalog registration."""
