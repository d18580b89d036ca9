"""Table folders, the append-only ticket store and the raw export reader."""
