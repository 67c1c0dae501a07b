"""DataFrame transforms: cleaning, indicators, dashboards, reports and serving."""
