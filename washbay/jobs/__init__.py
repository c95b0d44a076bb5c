"""Ready-to-run jobs over the film catalogue, rating events, catalogue deliveries and
stored cleaning plans. Each job takes a session and the folder holding the tables
(one parquet table per name) and returns its result as a DataFrame."""
