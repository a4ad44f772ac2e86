"""Read warehouse tables and queries, and register them as views."""
