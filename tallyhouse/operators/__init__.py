"""The store's business rules as DataFrame transformations. Publishing is handled by jobs and streams."""
