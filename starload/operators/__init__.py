"""DataFrame operators: cleaning, keys, dimensions, facts, calendar, profiling and checks."""
