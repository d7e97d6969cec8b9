"""Writers of exports and audit tables."""
