"""Reports over published trips: dashboard, revenue, routes, demand and approximate aggregates."""
