"""DataFrame operators: parsers, range joins, aggregates, top-k and paging."""
