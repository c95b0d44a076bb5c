"""Reading CSV files and catalogue deliveries, one-shot or incrementally."""
