"""Data layer for the sales dashboard: filters, the five charts and filter options."""
