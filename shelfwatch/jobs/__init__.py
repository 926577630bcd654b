"""Weekly entry points that export reports and return manifests."""
