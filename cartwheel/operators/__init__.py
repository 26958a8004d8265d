"""DataFrame-to-DataFrame operators: repeat removal, enrichment, CSV records, audits."""
