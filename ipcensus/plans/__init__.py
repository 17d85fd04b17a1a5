"""Jobs that run operators and persist their output. They are safe to rerun after a failure."""
