"""DataFrame-to-DataFrame operators: parsing, validation, enrichment, quarantine."""
