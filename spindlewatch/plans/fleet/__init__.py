"""Fleet-level jobs: drive inventory, placement and demand forecasting."""
