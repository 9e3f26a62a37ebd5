"""The data lake: the append-only activity log, its maintenance jobs and the dashboard queries."""
