"""DataFrame-to-DataFrame steps: conforming, quality rules, bounded results."""
