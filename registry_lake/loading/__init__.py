"""The lake ingestion pipeline: five stages from delivered archives to the gold table."""
