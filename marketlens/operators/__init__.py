"""DataFrame-to-DataFrame operators: parsing, typing, bridging, enrichment, reports."""
