"""Built-in jobs. Each takes a session and a source directory, and returns its result.

See ``smeltery.sources.extracts`` for the directory layout. Jobs that write tables also take a
``warehouse``; without one they use a new scratch warehouse, so they never modify existing data.

``sql/`` contains an independent reference query for each job, which the tests compare against.
"""
