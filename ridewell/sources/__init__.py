"""Reading source extracts and writing warehouse tables."""
