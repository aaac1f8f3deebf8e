"""Climate statistics over the cleaned readings and the station summaries."""
