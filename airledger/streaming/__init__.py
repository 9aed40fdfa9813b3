"""Tables maintained incrementally from a stream of raw readings.

Files can arrive out of order and months late, and no reading may be dropped, so watermarks cannot
be used to close windows. Keeping every window open would cause unbounded executor state. These
queries are therefore stateless: the stored table serves as their state, and each micro-batch reads
and rewrites only the affected periods.
"""
