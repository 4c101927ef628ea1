"""Generic DataFrame operators: dense ids, deduplication, dimensions, lookups, profiles, audits."""
