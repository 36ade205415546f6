"""Query plan utilities that keep task sizes bounded on very large or skewed tables."""
