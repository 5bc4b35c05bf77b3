"""Time, numeric and text column expressions shared by the operators."""
