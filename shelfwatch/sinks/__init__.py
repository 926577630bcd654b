"""Report export, manifests and partitioned result tables."""
