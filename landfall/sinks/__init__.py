"""Writers for the landing zone, versioned tables and the catalog."""
