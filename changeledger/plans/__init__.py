"""Ready-made jobs and queries for the customer feed, its partner feed and contacts."""
