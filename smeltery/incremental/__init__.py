"""Incremental table updates from numbered deliveries, avoiding full reloads.

Each batch is committed together with its batch number. If a job restarts or deliveries are
replayed, it resumes from the first batch not yet applied to its table.
"""
