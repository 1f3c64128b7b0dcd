"""DataFrame-to-DataFrame transformations, independent of where tables are stored."""
