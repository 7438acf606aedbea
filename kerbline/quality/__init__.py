"""Data quality rules and checks for the warehouse tables."""
