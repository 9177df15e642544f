"""DataFrame-to-DataFrame operators: range lookups, rankings, sketches,
sessions, hierarchies and time-series transforms."""
