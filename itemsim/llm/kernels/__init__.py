"""NumPy routines that run inside tasks, on one bounded lot of rows at a time."""
