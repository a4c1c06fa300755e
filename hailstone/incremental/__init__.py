"""Apply deliveries to stored tables incrementally, with the same result as a full rebuild."""
