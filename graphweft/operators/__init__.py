"""DataFrame transformations, organized into one package per topic."""
