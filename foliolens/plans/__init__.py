"""Ready-made reports read from a folder of source tables, and the batch jobs that write them."""
