"""Column expressions shared by the operators: types, missing values, dates, text, CSV fields."""
