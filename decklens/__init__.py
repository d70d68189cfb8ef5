"""decklens: card-usage analytics for a trading-card game, built on Spark DataFrames.

Deck lists and match replays are ingested in bulk or as a stream, their cards are
classified against a multilingual catalog, daily usage and deck counts are kept per
play mode, rolled up over trailing, seasonal and calendar periods, and published as
leaderboards and archetype tables.

Subpackages:

* ``functions`` - column expressions (deck-text parsing, card bit sets, calendar labels).
* ``sources``   - readers that turn raw tables and files into decks, replays and catalogs.
* ``operators`` - DataFrame -> DataFrame transformations (classification, usage, rollups,
  rankings, lookups, archetypes).
* ``sinks``     - stored tables: additive merges, snapshots, archives and exports.
* ``streaming`` - Structured Streaming jobs that keep the daily tables current.
* ``plans``     - end-to-end jobs over a folder of input tables.
"""

__version__ = "0.1.0"
