"""DataFrame-to-DataFrame operators: projections, change application, quality rules."""
