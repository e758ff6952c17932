"""Table maintenance: merges, incremental refresh and retention."""
