"""DataFrame operators: each takes a DataFrame and returns one, fitting with a fixed number of jobs."""
