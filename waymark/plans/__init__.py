"""Query plan patterns shared across jobs: lineage truncation, global row numbering and skew-resistant sequence operations."""
