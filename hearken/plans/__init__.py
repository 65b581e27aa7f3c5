"""Jobs that read the sources, run the operators and write warehouse tables."""
