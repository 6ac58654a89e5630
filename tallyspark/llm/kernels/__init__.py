"""What the operators run inside their tasks, on a bounded amount of data at a time."""
