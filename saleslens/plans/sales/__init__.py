"""Sales reports by location, time and amount."""
