"""Station-keyed DataFrame operators: daily roll-ups, windows, profiles, statistics."""
