"""DataFrame transformations for validation, loading, reporting and analytics."""
