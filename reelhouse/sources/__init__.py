"""Reading feeds and layer tables, and writing warehouse tables."""
