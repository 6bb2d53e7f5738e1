"""DataFrame-to-DataFrame operators: parsing, projections, rules, conforming,
deduplication and load events."""
