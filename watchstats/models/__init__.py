"""Models trained on the database tables.

Models with a parameter per user, movie or word are stored as tables, fitted with aggregations and
applied with joins. MLlib is used for models with a small, fixed size.
"""
