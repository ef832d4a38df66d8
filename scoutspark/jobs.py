"""Named jobs: one function per query, each taking ``(spark, base_dir)``.

``base_dir`` is a folder holding the input tables as ``<name>.parquet``
(players, market, club_division, club_division_prev, club_geo).  Every job
reads the whole tables it needs and returns a DataFrame; jobs that publish
tables or keep streaming progress write under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutspark import config, schema
from scoutspark.operators import (
    approx,
    asof,
    careers,
    cohorts,
    coverage,
    facets,
    graph,
    imputation,
    market as market_ops,
    names,
    nearby,
    quality,
    rankings,
    similarity,
    standings,
    summaries,
)
from scoutspark.operators.cleaning import coerce_stats, minutes_per_goal, resolve_age, add_links, club_max_games, team_time_share
from scoutspark.operators.dedup import dedupe_players as dedupe_names
from scoutspark.operators.filters import exclude_divisions, filter_international
from scoutspark.operators.market_lists import transfer_highlights as highlight_list, transfer_list as transfer_rows
from scoutspark.plans import curated, ranking_pages as pages, scouting
from scoutspark.plans import market as market_plan
from scoutspark.session import work_path
from scoutspark.sources.export import export_report as export_sink, published
from scoutspark.sources.tables import load_first_available, read_named, read_optional, table_path
from scoutspark.sources.versioned import new_version_id
from scoutspark.streaming import market as stream_market
from scoutspark.streaming import players as stream_players
from scoutspark.streaming.runner import file_stream, state_folder


# ---------------------------------------------------------------- inputs

def raw_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw stat lines."""
    return read_named(spark, base_dir, "players")


def curated_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated one-row-per-name players table (lazy)."""
    return scouting.prepare_players(raw_players(spark, base_dir))


def selected_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated players passing the default scouting filters."""
    return scouting.scouting_selection(curated_players(spark, base_dir))


def raw_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw squad rows."""
    return read_named(spark, base_dir, "market")


def club_maps(spark: SparkSession, base_dir: str) -> tuple[DataFrame | None, DataFrame | None]:
    """The current club map and the previous-season one, each None if missing."""
    return read_optional(spark, base_dir, "club_division"), read_optional(spark, base_dir, "club_division_prev")


def classified_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every squad member with previous division, class and origin family."""
    current, previous = club_maps(spark, base_dir)
    return market_plan.classified_market(raw_market(spark, base_dir), current, previous)


def market_kept(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squad rows outside the excluded divisions."""
    return exclude_divisions(raw_market(spark, base_dir))


def division_maps(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current and previous-season club-division maps."""
    current, previous = club_maps(spark, base_dir)
    current_map = market_ops.current_division_map(current, market_kept(spark, base_dir))
    return current_map, market_ops.previous_division_map(previous, current_map)


def resolved_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept squad rows with the previous club's division."""
    _, prev_map = division_maps(spark, base_dir)
    return market_ops.resolve_previous_division(market_kept(spark, base_dir), prev_map)


# ---------------------------------------------------------------- scouting

def prepare_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated one-row-per-name players table, published and read back."""
    return published(curated_players(spark, base_dir), _scoped(spark, base_dir, "tables", "prepared_players"))


def scouting_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated players passing the default scouting filters, with keys."""
    return selected_players(spark, base_dir)


def scouting_selection_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Young midfielders and forwards of the busiest clubs, with every scouting
    filter active: labels that scored, categories, divisions, clubs, positions,
    ages 17 to 23 and at least ten games."""
    players = curated_players(spark, base_dir)
    scorers = scouting.scorer_labels(players)
    chosen = scouting.scouting_selection(players, config.YOUNG_ATTACKERS)
    clubs = cohorts.busiest_clubs(players, 20)
    kept = chosen.join(scorers, "player_label", "left_semi").join(clubs, "club", "left_semi")
    return kept.select(*chosen.columns)


def player_rate_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw line: cleaned stats, minutes per goal and team time share."""
    cleaned = coerce_stats(raw_players(spark, base_dir).select("row_id", "club", "games", "mins", "goals"))
    rated = team_time_share(cleaned, club_max_games(cleaned))
    return minutes_per_goal(rated).select("row_id", "club", "games", "mins", "goals", "mins_per_goal", "team_time_pct")


def player_age_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw line: parsed birth date and resolved age."""
    raw = raw_players(spark, base_dir).select("row_id", "age", "birth_date_raw")
    return resolve_age(raw, config.AS_OF, keep_birth_date=True).select("row_id", "birth_date", "age")


def player_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw line: profile link and percent-encoded report link."""
    raw = raw_players(spark, base_dir).select("row_id", "player_id", "player", "club")
    return add_links(raw).select("row_id", "profile_url", "report_url")


def dedupe_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per player name: most games, most minutes, first row."""
    cleaned = coerce_stats(raw_players(spark, base_dir).select("row_id", "player", "club", "games", "mins"))
    return dedupe_names(cleaned).select("row_id", "player", "club", "games", "mins")


def division_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each division code with its league category and row count."""
    return summaries.division_categories(raw_players(spark, base_dir))


def headline_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players, top goals, mean age and total goals of the selection."""
    return summaries.headline_kpis(selected_players(spark, base_dir))


def age_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, minimum and maximum of known ages in the selection."""
    return summaries.age_bounds(selected_players(spark, base_dir))


def young_top_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division, the ten under-23 players with the most minutes."""
    return rankings.young_top_minutes(selected_players(spark, base_dir))


def young_top_goals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division, the ten under-23 players with the most goals."""
    return rankings.young_top_goals(selected_players(spark, base_dir))


def top_scorers(spark: SparkSession, base_dir: str) -> DataFrame:
    """All selected players by goals with their position."""
    return rankings.top_scorers(selected_players(spark, base_dir))


def scoring_efficiency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected players with two or more goals by minutes per goal."""
    return rankings.scoring_efficiency(selected_players(spark, base_dir))


def squad_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """All selected players with the full stat line, most games first."""
    return rankings.squad_listing(selected_players(spark, base_dir))


def top_scorers_per_division(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division, the ten selected players with the most goals."""
    return rankings.top_scorers_per_division(selected_players(spark, base_dir))


def youth_leaders_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per league category, the ten under-23 players with the most minutes."""
    return rankings.youth_leaders_by_category(selected_players(spark, base_dir))


def paginate_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """First page of fifty top scorers and the number of rows after it."""
    return rankings.paginate_ranking(selected_players(spark, base_dir))


def scouting_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter options of the scouting sidebar over all curated players."""
    keyed = scouting.with_selection_keys(curated_players(spark, base_dir))
    return facets.scouting_facets(keyed)


def reportable_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected players for whom a report can be requested."""
    return coverage.reportable_players(selected_players(spark, base_dir))


def club_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per located club, players observed, reports available and map tier."""
    geo = read_named(spark, base_dir, "club_geo")
    return coverage.club_coverage(selected_players(spark, base_dir), geo)


def geo_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated clubs that cannot be placed on the map, and why."""
    geo = read_named(spark, base_dir, "club_geo")
    return coverage.geo_coverage_gaps(curated_players(spark, base_dir), geo)


def division_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division, player counts, totals, mean age, under-23 and reportable counts."""
    return summaries.division_summary(curated_players(spark, base_dir))


def club_squad_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per club, players, most games, totals and mean share of playing time."""
    return summaries.club_squad_summary(curated_players(spark, base_dir))


def validate_players_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required columns checked; nulls and unreadable values per raw column."""
    return quality.validate_players_input(raw_players(spark, base_dir))


def namesake_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names whose lines carry two or more valid external ids."""
    return quality.namesake_collisions(raw_players(spark, base_dir))


def repeated_stat_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of lines equal apart from row id and scrape time."""
    return quality.repeated_stat_lines(raw_players(spark, base_dir))


def approx_players_per_division(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division, rows and a sketch estimate of distinct players."""
    return approx.approx_players_per_division(raw_players(spark, base_dir))


def approx_minutes_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division, approximate median and 90th percentile of minutes."""
    return approx.approx_minutes_quantiles(curated_players(spark, base_dir))


# ---------------------------------------------------------------- market

def prepare_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every squad member classified, published and read back."""
    return published(classified_market(spark, base_dir), _scoped(spark, base_dir, "tables", "prepared_market"))


def current_division_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current division per club."""
    return division_maps(spark, base_dir)[0]


def previous_division_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One previous-season division per club."""
    return division_maps(spark, base_dir)[1]


def resolve_previous_division(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kept squad row, the previous club's division last season."""
    return resolved_market(spark, base_dir).select("row_id", "prev_club", "prev_division")


def transfer_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per kept squad row, the compared levels and the recruitment class."""
    current_map, _ = division_maps(spark, base_dir)
    out = market_ops.classify_transfers(resolved_market(spark, base_dir), current_map, keep_levels=True)
    return out.select("row_id", "current_division", "prev_rank", "current_rank", "transfer_class", "origin_family")


def division_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strength rank of every division value in the market and previous map."""
    previous = read_named(spark, base_dir, "club_division_prev")
    return summaries.division_ranks(previous, raw_market(spark, base_dir))


def origin_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each previous-division value with its origin family."""
    return summaries.origin_families(resolved_market(spark, base_dir))


def market_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classified squad rows passing the default market filters."""
    return cohorts.market_selection(classified_market(spark, base_dir))


def market_selection_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squad members of the busiest clubs in the upper divisions with a
    top-academy past, once per choice of international history."""
    market = classified_market(spark, base_dir)
    clubs = cohorts.busiest_clubs(market_kept(spark, base_dir), 20)
    chosen_clubs = cohorts.market_selection(market, config.UPPER_DIVISIONS).join(clubs, "club", "left_semi")
    academy = chosen_clubs.where(F.col("top_academy") != config.NOT_ANSWERED).select(*market.columns)
    chosen = None
    for choice in (("Sim",), ("Não",), ("Sim", "Não")):
        rows = filter_international(academy, choice).select(F.lit("+".join(choice)).alias("choice"), *academy.columns)
        chosen = rows if chosen is None else chosen.unionByName(rows)
    return chosen


def market_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values offered by the market filters, ordered."""
    return facets.market_facets(classified_market(spark, base_dir))


def transfer_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected squad members by previous club, with their position."""
    return transfer_rows(cohorts.market_selection(classified_market(spark, base_dir)))


def transfer_highlights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected squad members with caps or a top-academy past."""
    return highlight_list(cohorts.market_selection(classified_market(spark, base_dir)))


def league_peers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squad rows in the divisions of the three busiest clubs."""
    market = market_kept(spark, base_dir).select("row_id", "club", "division")
    return cohorts.league_peers(market, cohorts.busiest_clubs(market, 3)).select("row_id", "club", "division")


BENCHMARK_DIVISIONS = config.MarketFilters(divisions=("CP_SerieA", "CP_SerieB"))


def comparison_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohorts of the two top national series against the national market."""
    return cohorts.comparison_cohorts(classified_market(spark, base_dir), BENCHMARK_DIVISIONS)


def transfer_class_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort, the percentage of rows in each recruitment class."""
    return cohorts.transfer_class_share(comparison_cohorts(spark, base_dir))


def origin_family_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort, the percentage of rows per origin family."""
    return cohorts.origin_family_share(comparison_cohorts(spark, base_dir))


def origin_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origin shares of the default selection beside its context."""
    return cohorts.origin_benchmark(classified_market(spark, base_dir))


def origin_benchmark_for_clubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origin shares of the three busiest clubs together, beside their leagues."""
    clubs = tuple(row["club"] for row in cohorts.busiest_clubs(market_kept(spark, base_dir), 3).collect())
    market = classified_market(spark, base_dir)
    # No club chosen is an empty selection here, not a missing filter.
    return cohorts.origin_benchmark(market if clubs else market.limit(0), config.MarketFilters(clubs=clubs))


def order_share_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark categories ordered by their summed share."""
    return cohorts.order_share_categories(origin_benchmark(spark, base_dir))


def origin_benchmark_all_clubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every club, its origin shares beside its league peers'."""
    return cohorts.origin_benchmark_all_clubs(classified_market(spark, base_dir))


def origin_benchmark_all_divisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every division, its origin shares beside the national ones."""
    return cohorts.origin_benchmark_all_divisions(classified_market(spark, base_dir))


def division_transfer_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squad members each division drew from each origin family."""
    return summaries.division_transfer_flow(classified_market(spark, base_dir))


def club_recruitment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per club, rows per recruitment class and highlights."""
    return summaries.club_recruitment_profile(classified_market(spark, base_dir))


def feeder_clubs_per_division(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division, the five previous clubs that supplied most players."""
    return summaries.feeder_clubs_per_division(classified_market(spark, base_dir))


def unmapped_previous_clubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous clubs that fall through to the not-found label."""
    return quality.unmapped_previous_clubs(resolved_market(spark, base_dir))


def club_map_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clubs listed more than once in a club map, with the winning division."""
    return quality.club_map_conflicts(
        read_named(spark, base_dir, "club_division"), read_named(spark, base_dir, "club_division_prev")
    )


def promoted_relegated_clubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clubs whose division changed since last season, with the direction."""
    current_map, prev_map = division_maps(spark, base_dir)
    return quality.promoted_relegated_clubs(current_map, prev_map)


def market_scouting_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stat lines and squad rows per (player, club)."""
    return quality.market_scouting_reconcile(raw_players(spark, base_dir), raw_market(spark, base_dir))


def approx_frequent_previous_clubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous clubs holding at least one percent of squad rows."""
    return approx.frequent_previous_clubs(raw_market(spark, base_dir))


# ---------------------------------------------------------------- sources and sinks

# Layout generation of maintained state; a new layout starts fresh state and
# stream progress instead of resuming from folders it cannot read.
STATE_LAYOUT = "layout-4"


def _scoped(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """A working folder for a job over the tables of ``base_dir``."""
    digest = hashlib.sha1(base_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, STATE_LAYOUT, *parts, digest)


def load_players_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first usable players source: the players table, then an archive
    location that is normally absent; an empty players table otherwise."""
    sources = [table_path(base_dir, "players"), table_path(base_dir, "players_archive")]
    return load_first_available(spark, sources, schema.RAW_PLAYERS)


def load_market_with_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """The squad table, or the selected scouting players when no squad
    source is usable."""
    return market_plan.load_market(
        spark, [table_path(base_dir, "market")], lambda: selected_players(spark, base_dir)
    )


def export_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the full squad listing to this application's folder and read it back."""
    folder = _scoped(spark, base_dir, "exports", "squad_listing", spark.sparkContext.applicationId)
    return export_sink(squad_listing(spark, base_dir), folder, fmt="parquet")


def scouting_reports_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate once, then write every scouting report to its own folder."""
    root = _scoped(spark, base_dir, "reports", "scouting")
    geo = read_named(spark, base_dir, "club_geo")
    return scouting.export_scouting_reports(spark, raw_players(spark, base_dir), geo, root)


def market_reports_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify once, then write the benchmark, transfer list and highlights."""
    root = _scoped(spark, base_dir, "reports", "market")
    current, previous = club_maps(spark, base_dir)
    return market_plan.export_market_reports(spark, raw_market(spark, base_dir), current, previous, root)


def refresh_players_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the curated players table and swap it in as one version."""
    root = _scoped(spark, base_dir, "tables", "curated_players")
    return curated.refresh_snapshot(spark, raw_players(spark, base_dir), root)


UPSERT_SPLIT = datetime.datetime(2026, 1, 1, 0, 0, 0, tzinfo=datetime.timezone.utc)


def upsert_players_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the lines scraped before 2026 as the curated table, then merge
    the later lines in as one batch."""
    root = _scoped(spark, base_dir, "tables", "curated_players_upsert", new_version_id())
    raw = raw_players(spark, base_dir)
    split = F.lit(UPSERT_SPLIT)
    curated.refresh_snapshot(spark, raw.where(F.col("scraped_at") < split), root)
    return curated.upsert_batch(spark, raw.where(F.col("scraped_at") >= split), root)


COVERAGE_BATCH = datetime.datetime(2026, 6, 1, 0, 0, 0, tzinfo=datetime.timezone.utc)


def club_coverage_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clubs whose coverage changed with the lines scraped since June 2026.

    Earlier lines build the curated table with its counts per club; the later
    ones are merged as one batch that changes the counts."""
    root = _scoped(spark, base_dir, "tables", "coverage_changes", new_version_id())
    raw = raw_players(spark, base_dir)
    split = F.lit(COVERAGE_BATCH)
    curated.refresh_snapshot(spark, raw.where(F.col("scraped_at") < split), root)
    before = curated.read_state(spark, root)[curated.COVERAGE_PART]
    curated.upsert_batch(spark, raw.where(F.col("scraped_at") >= split), root)
    return coverage.coverage_changes(before, curated.read_state(spark, root)[curated.COVERAGE_PART])


def ranking_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the whole scoring ranking and return the index of its pages."""
    root = _scoped(spark, base_dir, "tables", "ranking")
    return pages.page_index(pages.publish_ranking(selected_players(spark, base_dir), root))


# ---------------------------------------------------------------- streams

def _stream_root(spark: SparkSession, base_dir: str, table: str, name: str) -> str:
    """The state folder of stream ``name`` over the present files of a table."""
    return state_folder(spark, table_path(base_dir, table), _scoped(spark, base_dir, "streams", name))


def stream_players_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated players kept current from a stream of the players files."""
    root = _stream_root(spark, base_dir, "players", "players_refresh")
    lines = file_stream(spark, table_path(base_dir, "players"), schema.RAW_PLAYERS, pattern="*")
    return stream_players.refresh_players(spark, lines, root)


def stream_club_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Club coverage kept current from a stream of the players files."""
    root = _stream_root(spark, base_dir, "players", "club_coverage")
    lines = file_stream(spark, table_path(base_dir, "players"), schema.RAW_PLAYERS, pattern="*")
    geo = read_named(spark, base_dir, "club_geo")
    return stream_players.refresh_club_coverage(spark, lines, geo, root)


def _market_stream(spark: SparkSession, base_dir: str, name: str) -> dict[str, DataFrame]:
    """Run the market stream for ``name`` and return its tables."""
    root = _stream_root(spark, base_dir, "market", name)
    rows = file_stream(spark, table_path(base_dir, "market"), schema.MARKET, pattern="*")
    current, previous = club_maps(spark, base_dir)
    return stream_market.refresh_market(spark, rows, current, previous, root)


def stream_market_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classified market kept current from a stream of the market files."""
    return _market_stream(spark, base_dir, "market_refresh")[stream_market.CLASSIFIED_PART]


def stream_transfer_class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squad members per club and recruitment class over a market stream."""
    return _market_stream(spark, base_dir, "transfer_class_counts")[stream_market.COUNTS_PART]


# ---------------------------------------------------------------- network

def _domestic_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted club -> previous-club edges of domestic moves."""
    current_map, prev_map = division_maps(spark, base_dir)
    known = current_map.select("club").unionByName(prev_map.select("club"))
    return graph.domestic_moves(classified_market(spark, base_dir), known)


def transfer_network_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clubs grouped into components connected by domestic moves."""
    return graph.connected_components(_domestic_moves(spark, base_dir))


def feeder_club_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of clubs over domestic moves (club -> previous club)."""
    return graph.feeder_rank(_domestic_moves(spark, base_dir))


# ---------------------------------------------------------------- models

def age_imputation_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated ages for stat lines without a readable age or birth date."""
    cleaned = scouting.clean_stat_lines(raw_players(spark, base_dir))
    rated = minutes_per_goal(team_time_share(cleaned, club_max_games(cleaned.select("club", "games"))))
    return imputation.impute_ages(resolve_age(rated, config.AS_OF))


def similar_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each selected player, the five nearest same-position profiles."""
    return similarity.nearest_profiles(selected_players(spark, base_dir), k=5)


# ---------------------------------------------------------------- further summaries

def club_age_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per club, the age make-up of the curated players."""
    return summaries.club_age_profile(curated_players(spark, base_dir))


def transfer_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per division, how squad members arrived (transfer, loan, free, ...)."""
    return summaries.transfer_type_mix(classified_market(spark, base_dir))


# ---------------------------------------------------------------- careers and comparisons

def player_season_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Season totals per player id over all clubs played for."""
    return careers.season_totals(raw_players(spark, base_dir))


def player_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The person behind each stat line, by external id or name and birth date."""
    raw = raw_players(spark, base_dir).select("row_id", "player_id", "player", "age", "birth_date_raw")
    return careers.player_identities(resolve_age(raw, config.AS_OF, keep_birth_date=True))


def in_season_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes of club during the season, in the order lines were scraped."""
    return careers.in_season_moves(raw_players(spark, base_dir))


def squad_last_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each squad row, the latest stat line known when it was scraped."""
    return asof.squad_last_stats(raw_market(spark, base_dir), raw_players(spark, base_dir))


def club_name_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For previous clubs that no map knows, the known clubs with nearly the same name."""
    _, previous_map = division_maps(spark, base_dir)
    return names.name_suggestions(unmapped_previous_clubs(spark, base_dir), previous_map)


def nearby_scouting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per located club, the players and reports within 25 km."""
    return nearby.nearby_scouting(club_coverage(spark, base_dir))


def filter_option_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each option of the scouting filters, the players it would give under
    the other filters of ``scouting_selection_filtered``."""
    players = curated_players(spark, base_dir)
    return scouting.filter_option_counts(players, config.YOUNG_ATTACKERS, cohorts.busiest_clubs(players, 20))


def club_origin_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every club, its recruitment shares with 95 % ranges beside its league's."""
    return cohorts.origin_ranges(classified_market(spark, base_dir))


def monthly_ranking_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scoring ranking at the end of each month of the season."""
    lines = raw_players(spark, base_dir).select("row_id", "player", "club", "games", "mins", "goals", "scraped_at")
    return standings.monthly_rankings(coerce_stats(lines), "2025-07-01", 12, config.DEFAULT_MIN_GAMES)


def player_peer_standing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each selected player stands among peers of position and league category."""
    return standings.peer_standing(selected_players(spark, base_dir))
