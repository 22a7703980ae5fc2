"""Sources: reading tables, validating raw input, quarantines and managed tables."""
