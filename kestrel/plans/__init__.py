"""Named jobs composed from the operators: rating reports, ticket and star warehouses,
keyed tables and search feeding."""
