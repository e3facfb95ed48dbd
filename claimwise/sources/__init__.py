"""Reading input tables and message streams; writing sinks."""
