"""DataFrame transformations that make up the dashboard report."""
