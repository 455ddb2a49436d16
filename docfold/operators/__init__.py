"""DataFrame operators: joins, nesting, unnesting, cleaning and warehouse loads."""
