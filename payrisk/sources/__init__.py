"""Sources and sinks: input tables, stored tables, CSV, the raw card feed and relational databases."""
