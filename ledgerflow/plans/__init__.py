"""Table loads composed from the general operators: staging, dimensions, facts, marts."""
