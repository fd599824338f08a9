"""Data sources and sinks: input tables, file contents, the store and the warehouse."""
