"""DataFrame operators: cleaning, joins, coverage, counts, profiles, documents, ordering."""
