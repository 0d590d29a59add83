"""Reading sources with declared schemas, parsing run reports and artifacts, and writing results."""
