"""Readers for the raw inputs and a versioned store for derived tables."""

from rinkside.sources.feed import FeedTables, load_feed_tables, read_game_feed, read_leagues, read_teams
from rinkside.sources.store import TableStore, shared_work_dir

__all__ = [
    "FeedTables",
    "TableStore",
    "load_feed_tables",
    "read_game_feed",
    "read_leagues",
    "read_teams",
    "shared_work_dir",
]
