"""Jobs run by a scheduler. Each is safe to rerun after either a failure or a success."""
