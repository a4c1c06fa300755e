"""Reports built on the fact table and marts: dashboard, zones, routes, revenue and sketches."""
