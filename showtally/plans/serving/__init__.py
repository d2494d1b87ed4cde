"""Serving layer: paginated reports, lookups and exports."""
