"""wikitide: Spark-native analytics over streams of wiki change events.

The package turns raw server-sent-event feed lines into a stored event table,
keeps minute, day and all-time counters and leaderboards, scores activity
spikes, and answers historical dashboard questions.  Every transformation is a
DataFrame -> DataFrame function so Catalyst plans the whole job; only
``sources.store`` and ``streaming`` perform I/O.

Sub-packages:

* ``functions``  -- column expressions shared by all operators (time buckets,
  exact rounding, type pivots).
* ``sources``    -- table readers, feed-line decoding and the stored tables.
* ``operators``  -- ingest, counters, historical analytics, sketches, model.
* ``plans``      -- one job per report: reads a dataset folder, runs operators.
* ``streaming``  -- Structured Streaming ingest and bounded-state counters.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
