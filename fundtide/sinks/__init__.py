"""Output sinks: reports of named tables, and tables updated incrementally in batches."""
