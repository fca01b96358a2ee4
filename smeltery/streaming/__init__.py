"""Structured Streaming jobs that update warehouse tables as rows arrive.

The warehouse accepts arbitrarily late data, so there are no watermarks. Instead of holding all
history in the state store, a job compares each micro-batch with the tables it has written. Every
table records its last committed micro-batch, which makes replay after a failure idempotent.

Each function starts a query and returns it. By default the query stops after processing all
available data; pass ``every="1 minute"`` to keep it running on a processing-time trigger.
"""
