"""DataFrame operators of the catalog, ranking, search and answer jobs."""
