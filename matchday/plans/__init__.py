"""Plans: jobs over a folder of tables, and stored, re-runnable loads."""
