"""DataFrame transformations: rules, aggregations and analyses."""
