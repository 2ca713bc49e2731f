"""Table builders, reports and the warehouse refresh."""
