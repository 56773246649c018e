"""Record linkage for payments, merchant name variants and households."""
