"""DataFrame operators: rating aggregates, projections, validation, top cuts, keyed tables,
layouts, search documents and envelope encryption."""
