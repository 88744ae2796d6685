"""Data sources and sinks: tables, log directories, topics and external stores."""
