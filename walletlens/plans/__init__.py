"""Plans: how operators are wired into queries and jobs."""
