"""DataFrame transformations that build the property sales tables and reports."""
