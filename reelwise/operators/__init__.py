"""Reusable DataFrame operators: cleaning, ranking and model building blocks."""
