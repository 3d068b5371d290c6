"""Operators: functions from DataFrames to DataFrames.

* ``inbox``: read horizon, conversation statistics and list, unread feed, as-of and aging views
* ``threads``: threads, transcripts and answers to thread-view requests
* ``marking``: short-code normalisation and marking conversations read
* ``outbox``: approval gate, gateway bodies, responses, receipts and resubmissions
* ``reports``: the conversation digest and the unread digest as numbered lines
* ``activity``: volume, backlog, sessions, lengths, SMS segments, reply and read latency
* ``quality``: validation, replays, id collisions, contact book checks
* ``approx``: heavy hitters, daily distinct numbers and latency quantiles in bounded memory
* ``identity``: contact identity clusters and per-person statistics
* ``priority``: the learned reply-priority score
* ``sequence``: skew-safe as-of lookups and global row numbering used by the others
"""
