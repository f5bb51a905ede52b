"""Table schemas, readers and atomic writers."""
