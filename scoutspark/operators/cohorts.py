"""Market selection, benchmark cohorts and recruitment-origin shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutspark import config
from scoutspark.operators.filters import filter_in, filter_international
from scoutspark.operators.ranges import club_origin_ranges
from scoutspark.session import checkpoint_root

BREAKDOWN_CLASS = "transfer_class"
BREAKDOWN_FAMILY = "origin_family"


def market_selection(market: DataFrame, filters: config.MarketFilters = config.MarketFilters()) -> DataFrame:
    """Apply the market filters; a filter on an absent column is ignored."""
    df = filter_in(
        market,
        {
            "division": filters.divisions,
            "club": filters.clubs,
            "origin_family": filters.origin_families,
            "top_academy": filters.academies,
        },
    )
    return filter_international(df, filters.international)


def _selection_test(market: DataFrame, filters: config.MarketFilters) -> Column:
    """The market-selection filters as one predicate (for cohort tagging)."""
    test = F.lit(True)
    for column, values in (
        ("division", filters.divisions),
        ("club", filters.clubs),
        ("origin_family", filters.origin_families),
        ("top_academy", filters.academies),
    ):
        if values and column in market.columns:
            test = test & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    if "international" in market.columns:
        yes = config.INTERNATIONAL_YES in filters.international
        no = config.INTERNATIONAL_NO in filters.international
        intl = F.col("international")
        if yes and not no:
            test = test & ~intl.eqNullSafe(config.NOT_ANSWERED)
        elif no and not yes:
            test = test & F.coalesce(intl == F.lit(config.NOT_ANSWERED), F.lit(False))
    return test


def league_divisions(market: DataFrame, clubs: list[str] | DataFrame) -> DataFrame:
    """Distinct non-null divisions in which the given clubs have rows.

    ``clubs`` is a list of names or a DataFrame with a ``club`` column.
    """
    rows = market.where(F.col("division").isNotNull())
    if isinstance(clubs, DataFrame):
        rows = rows.join(clubs.select("club").distinct(), on="club", how="left_semi")
    else:
        rows = rows.where(F.col("club").isin(list(clubs)))
    return rows.select("division").distinct()


def league_peers(market: DataFrame, clubs: list[str] | DataFrame) -> DataFrame:
    """Every row in a division where one of ``clubs`` has a row (semi-join)."""
    return market.join(league_divisions(market, clubs), on="division", how="left_semi")


def busiest_clubs(market: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` non-null clubs with most rows, ties by club (a top-k)."""
    return (
        market.where(F.col("club").isNotNull())
        .groupBy("club")
        .count()
        .orderBy(F.col("count").desc(), F.col("club").asc())
        .limit(n)
        .select("club")
    )


def comparison_cohorts(market: DataFrame, filters: config.MarketFilters = config.MarketFilters()) -> DataFrame:
    """Tag rows with the benchmark cohorts they belong to.

    The selection is named after the most specific active filter; its
    context is the clubs' leagues (clubs chosen), the whole market
    (divisions only) or absent.  Membership is computed per row and
    exploded, so the market is read once; a row can be in both cohorts.
    """
    selected = _selection_test(market, filters)
    if filters.clubs:
        sel_name, ctx_name = config.COHORT_CLUBS, config.COHORT_LEAGUE
        peers = league_divisions(market, list(filters.clubs)).withColumn("_peer", F.lit(True))
        tagged = market.join(peers, on="division", how="left")
        in_context = F.coalesce(F.col("_peer"), F.lit(False))
    elif filters.divisions:
        sel_name, ctx_name = config.COHORT_DIVISIONS, config.COHORT_NATIONAL
        tagged, in_context = market, F.lit(True)
    else:
        sel_name, ctx_name = config.COHORT_NATIONAL, None
        tagged, in_context = market, F.lit(False)
    memberships = [F.when(selected, F.lit(sel_name))]
    if ctx_name is not None:
        memberships.append(F.when(in_context, F.lit(ctx_name)))
    return (
        tagged.withColumn("cohort", F.explode(F.array(*memberships)))
        .where(F.col("cohort").isNotNull())
        .select("row_id", "cohort", "transfer_class", "origin_family", "prev_division")
    )


def _shares(counts: DataFrame, within: list[str], name: str = "pct") -> DataFrame:
    """``100 * rows / rows of the group`` over an aggregated (small) table."""
    total = F.sum("rows").over(Window.partitionBy(*within))
    return counts.withColumn(name, F.lit(100.0) * F.col("rows") / total)


def transfer_class_share(cohorts: DataFrame) -> DataFrame:
    """Percentage of each cohort's rows per recruitment class (unrounded)."""
    counts = cohorts.groupBy("cohort", "transfer_class").agg(F.count(F.lit(1)).alias("rows"))
    return _shares(counts, ["cohort"]).select("cohort", "transfer_class", "pct")


def origin_family_share(cohorts: DataFrame) -> DataFrame:
    """Percentage of each cohort's rows per origin family, leaving rows with
    an unknown previous division out of both sides of the ratio."""
    counts = (
        cohorts.where(F.col("prev_division").isNotNull())
        .groupBy("cohort", "origin_family")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return _shares(counts, ["cohort"]).select("cohort", "origin_family", "pct")


def breakdown_entries(df: DataFrame) -> Column:
    """Per row, its (breakdown, category) entries: the recruitment class
    always, the origin family only when the previous division is known."""
    return F.filter(
        F.array(
            F.struct(F.lit(BREAKDOWN_CLASS).alias("breakdown"), F.col("transfer_class").alias("category")),
            F.when(
                F.col("prev_division").isNotNull(),
                F.struct(F.lit(BREAKDOWN_FAMILY).alias("breakdown"), F.col("origin_family").alias("category")),
            ),
        ),
        lambda e: e.isNotNull(),
    )


def breakdown_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per ``keys`` + (breakdown, category), one partial aggregate."""
    return (
        df.select(*keys, F.explode(breakdown_entries(df)).alias("_e"))
        .groupBy(*keys, F.col("_e.breakdown").alias("breakdown"), F.col("_e.category").alias("category"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def origin_benchmark(market: DataFrame, filters: config.MarketFilters = config.MarketFilters()) -> DataFrame:
    """Recruitment-origin shares of the selection beside its context."""
    counts = breakdown_counts(comparison_cohorts(market, filters), ["cohort"])
    return _shares(counts, ["cohort", "breakdown"]).select("cohort", "breakdown", "category", "pct")


def order_share_categories(benchmark: DataFrame) -> DataFrame:
    """Order each breakdown's categories by their share summed over cohorts,
    smallest first (ties by category)."""
    totals = benchmark.groupBy("breakdown", "category").agg(F.sum("pct").alias("total_pct"))
    w = Window.partitionBy("breakdown").orderBy(F.col("total_pct").asc(), F.col("category").asc())
    return totals.withColumn("ordinal", F.row_number().over(w).cast("int"))


def _rows_by(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys, "breakdown", "category").agg(F.sum("rows").alias("rows"))


def club_cohort_counts(market: DataFrame) -> DataFrame:
    """For every club, the rows of its squad and of its leagues per category.

    One partial aggregate per (club, division, breakdown, category) reads the
    market once and is checkpointed; club counts, division counts and each
    club's divisions all come from that small table.  The league
    cohort of a club is the union of its divisions' rows, so its counts are
    sums of per-division counts: no row is paired with another.
    """
    checkpoint_root(market.sparkSession)
    base = breakdown_counts(market, ["club", "division"]).checkpoint(eager=True)
    club_counts = _rows_by(base.where(F.col("club").isNotNull()), ["club"]).withColumn(
        "cohort", F.lit(config.COHORT_CLUBS)
    )
    division_counts = _rows_by(base.where(F.col("division").isNotNull()), ["division"])
    club_divisions = (
        base.where(F.col("club").isNotNull() & F.col("division").isNotNull()).select("club", "division").distinct()
    )
    league_counts = _rows_by(club_divisions.join(division_counts, on="division"), ["club"]).withColumn(
        "cohort", F.lit(config.COHORT_LEAGUE)
    )
    return club_counts.unionByName(league_counts)


def origin_benchmark_all_clubs(market: DataFrame) -> DataFrame:
    """For every club, its shares beside its league peers' shares."""
    shares = _shares(club_cohort_counts(market), ["club", "cohort", "breakdown"])
    return shares.select("club", "cohort", "breakdown", "category", "pct")


def origin_ranges(market: DataFrame) -> DataFrame:
    """For every club, its shares with 95 % ranges, beside its league's shares."""
    within = ["club", "cohort", "breakdown"]
    counts = club_cohort_counts(market).withColumn("squad_rows", F.sum("rows").over(Window.partitionBy(*within)))
    own = counts.where(F.col("cohort") == config.COHORT_CLUBS).drop("cohort")
    league = counts.where(F.col("cohort") == config.COHORT_LEAGUE)
    return club_origin_ranges(own, league.withColumn("pct", 100.0 * F.col("rows") / F.col("squad_rows")))


def origin_benchmark_all_divisions(market: DataFrame) -> DataFrame:
    """For every division, its shares beside the national shares, over every
    (breakdown, category) present nationally (0 where a division lacks it).

    One partial aggregate per (division, breakdown, category) reads the
    market once and is checkpointed.  The national categories are few (eight classes, nine
    families); they are attached to each division as one array from a scalar
    subquery and exploded, and the division's own counts are joined on the
    full key.
    """
    checkpoint_root(market.sparkSession)
    base = breakdown_counts(market, ["division"]).checkpoint(eager=True)
    national = _shares(_rows_by(base, []), ["breakdown"], "national_pct")
    grid = national.select(F.collect_list(F.struct("breakdown", "category", "national_pct"))).scalar()
    divisions = base.where(F.col("division").isNotNull()).select("division").distinct()
    frame = divisions.select("division", F.explode(grid).alias("_g")).select(
        "division", "_g.breakdown", "_g.category", "_g.national_pct"
    )
    own = _shares(base.where(F.col("division").isNotNull()), ["division", "breakdown"])
    return (
        frame.join(own.select("division", "breakdown", "category", "pct"), on=["division", "breakdown", "category"], how="left")
        .withColumn("pct", F.coalesce(F.col("pct"), F.lit(0.0)))
        .select("division", "breakdown", "category", "pct", "national_pct")
    )
