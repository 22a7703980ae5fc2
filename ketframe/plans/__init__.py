"""Jobs over the service tables, one module per subject area."""
