"""DataFrame transformations. They depend on table schemas but not on storage locations."""
