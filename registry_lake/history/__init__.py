"""Registry history: point-in-time queries, changes between snapshots, and validity periods."""
