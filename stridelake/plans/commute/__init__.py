"""Employee commute distances and quality checks on map service results."""
