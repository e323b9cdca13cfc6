"""Jobs that maintain the stored tables the reports read.

Tables live in a :class:`rinkside.sources.store.TableStore` (numbered,
append-only versions on shared storage):

``current_games``  latest valid delivery per game
``quarantine``     every rejected delivery with its reason
``team_games``     the team-game table
``team_season_metrics``, ``team_headtohead``, ``team_current_metrics``

:mod:`rinkside.plans.live_tables` keeps the same tables current without full
rebuilds.

Every job is safe to rerun after a stop: inputs are merged by version, so
applying a delivery twice changes nothing, and a version only becomes
visible once Spark has committed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkside.operators import feed as feed_ops
from rinkside.operators import season as season_ops
from rinkside.operators import team_games as tg_ops
from rinkside.plans.checks import assert_one_row_per_side
from rinkside.schemas import CURRENT_GAMES_COLUMNS, TEAM_GAMES_COLUMNS
from rinkside.sources.feed import feed_paths, load_feed_tables
from rinkside.sources.report_tables import ReportTables
from rinkside.sources.store import TableStore, input_fingerprint, new_run_dir, portions, shared_work_dir


def ingest_feed(store: TableStore, feed: DataFrame, leagues: DataFrame, teams: DataFrame) -> DataFrame:
    """Quarantine invalid deliveries and upsert valid ones into ``current_games``.

    The quarantine and every portion of the merge scan the feed, which is cheaper than to
    materialise it with its long notes. Returns the stored current games.
    """
    classified = feed_ops.classify_feed(feed, leagues, teams)
    rejected = (
        classified.where(F.col("reject_reason").isNotNull())
        .select("game_id", "version", "status", "league", F.col("reject_reason").alias("reason"))
    )
    previous_rejected = store.read("quarantine")
    if previous_rejected is not None:
        rejected = previous_rejected.unionByName(rejected)
    store.write("quarantine", rejected.dropDuplicates(["game_id", "version"]))

    valid = classified.where(F.col("reject_reason").isNull()).select(*CURRENT_GAMES_COLUMNS)
    stored = store.read("current_games")
    size = feed.count() + (0 if stored is None else stored.count())
    merged = (
        feed_ops.merge_current_games(None if stored is None else stored.where(portion), valid.where(portion))
        # games of a league-season lie side by side, which makes the table and its later shuffles smaller
        .sortWithinPartitions("league", "season", "home_team")
        for portion in portions(size, ["game_id"])
    )
    version = store.write("current_games", merged)
    return store.read("current_games", version)


def build_team_games(store: TableStore, current: DataFrame | None = None) -> DataFrame:
    """Write ``team_games`` from the stored current games.

    A repeated key fails the build, and the version before stays in use.
    """
    current = store.read("current_games") if current is None else current
    rows = (
        # a team's games lie side by side, which makes the table and its later shuffles smaller
        tg_ops.team_games(current.where(portion)).sortWithinPartitions("season", "league", "team", "date")
        for portion in portions(current.count(), ["season"])
    )
    version = store.write("team_games", rows, partition_by=["season"], check=assert_one_row_per_side)
    return store.read("team_games", version).select(*TEAM_GAMES_COLUMNS)


def build_season_tables(store: TableStore, team_games: DataFrame, leagues: DataFrame) -> dict[str, DataFrame]:
    """Write the three season tables from a stored team-game table."""
    out = {}
    tsm_version = store.write("team_season_metrics", season_ops.team_season_metrics(team_games, leagues))
    tsm = store.read("team_season_metrics", tsm_version)
    out["team_season_metrics"] = tsm
    h2h_version = store.write("team_headtohead", season_ops.head_to_head(team_games))
    out["team_headtohead"] = store.read("team_headtohead", h2h_version)
    tcm_version = store.write("team_current_metrics", season_ops.team_current_metrics(team_games, tsm))
    out["team_current_metrics"] = store.read("team_current_metrics", tcm_version)
    return out


def daily_refresh(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Ingest the feed and rebuild every table the reports read.

    Returns one row per written table with its version and row count.
    """
    store = TableStore(spark, store_root)
    inputs = load_feed_tables(spark, data_dir)
    current = ingest_feed(store, inputs.game_feed, inputs.leagues, inputs.teams)
    team_games = build_team_games(store, current)
    season_tables = build_season_tables(store, team_games, inputs.leagues)
    written = {"current_games": current, "team_games": team_games, **season_tables}
    rows = [(name, store.latest_version(name), df.count()) for name, df in written.items()]
    return spark.createDataFrame(rows, "table string, version int, row_count long")


# Stored tables are rebuilt when the rules behind them change: raise this number with every such change.
DERIVATION = 2
SEASON_TABLES = ("team_season_metrics", "team_headtohead", "team_current_metrics")


def materialized_store(spark: SparkSession, data_dir: str, name: str) -> TableStore:
    """The store of derived tables for the inputs in ``data_dir``, with the table ``name`` and those it is made from.

    Tables are built once per input fingerprint below the shared work folder
    and reused by every report while the input files are unchanged, the way
    a dashboard reads tables refreshed upstream. Missing tables are built
    from the ones already stored; an interrupted build is simply redone.
    """
    paths = list(feed_paths(data_dir).values())
    store = TableStore(spark, f"{shared_work_dir(spark)}/rinkside/tables-{DERIVATION}-{input_fingerprint(spark, paths)}")
    if store.latest_version(name) is not None:
        return store
    inputs = load_feed_tables(spark, data_dir)
    current = store.read("current_games")
    if current is None:
        current = ingest_feed(store, inputs.game_feed, inputs.leagues, inputs.teams)
    if name == "current_games":
        return store
    team_games = store.read("team_games")
    if team_games is None:
        team_games = build_team_games(store, current)
    if name in SEASON_TABLES:
        build_season_tables(store, team_games.select(*TEAM_GAMES_COLUMNS), inputs.leagues)
    return store


def stored_table(spark: SparkSession, data_dir: str | ReportTables, name: str) -> DataFrame:
    """One derived table: for the inputs in ``data_dir``, built on first use, or from ready-made tables."""
    if isinstance(data_dir, ReportTables):
        return tg_ops.games_of_rows(data_dir.team_games) if name == "current_games" else getattr(data_dir, name)
    table = materialized_store(spark, data_dir, name).read(name)
    return table.select(*TEAM_GAMES_COLUMNS) if name == "team_games" else table


def ingest_game_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed into a fresh store and return the current games."""
    store = TableStore(spark, new_run_dir(spark, "ingest"))
    inputs = load_feed_tables(spark, data_dir)
    return ingest_feed(store, inputs.game_feed, inputs.leagues, inputs.teams)


def build_team_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed, write ``team_games`` and return the stored rows."""
    store = TableStore(spark, new_run_dir(spark, "team-games"))
    inputs = load_feed_tables(spark, data_dir)
    current = ingest_feed(store, inputs.game_feed, inputs.leagues, inputs.teams)
    return build_team_games(store, current)


def _season_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    store = TableStore(spark, new_run_dir(spark, table.replace("_", "-")))
    inputs = load_feed_tables(spark, data_dir)
    current = ingest_feed(store, inputs.game_feed, inputs.leagues, inputs.teams)
    team_games = build_team_games(store, current)
    return build_season_tables(store, team_games, inputs.leagues)[table]


def build_team_season_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``team_season_metrics`` from the feed and return the stored rows."""
    return _season_job(spark, data_dir, "team_season_metrics")


def build_head_to_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``team_headtohead`` from the feed and return the stored rows."""
    return _season_job(spark, data_dir, "team_headtohead")


def build_team_current_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``team_current_metrics`` from the feed and return the stored rows."""
    return _season_job(spark, data_dir, "team_current_metrics")


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh into a fresh store below the checkpoint folder."""
    return daily_refresh(spark, data_dir, new_run_dir(spark, "daily"))
