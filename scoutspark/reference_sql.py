"""Reference SQL for the named queries, in DuckDB's dialect.

Each constant states, independently of the Spark plans in ``jobs``, what a
query returns over the input tables registered as views under their names
(players, market, club_division, club_division_prev, club_geo).  The tests
compare the Spark jobs with these statements.  Shared steps (cleaning,
dedup, market classification) are common table expressions that several
statements start from.
"""

from __future__ import annotations

from scoutspark import config

# ------------------------------------------------------------ fragments

_DECIMAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in_list(values) -> str:
    return "(" + ", ".join(_quote(v) for v in values) + ")"


def _number(c: str) -> str:
    return f"(CASE WHEN regexp_extract({c}, '{_DECIMAL}', 1) <> '' THEN TRY_CAST(regexp_extract({c}, '{_DECIMAL}', 1) AS DOUBLE) END)"


def _clean(c: str) -> str:
    return f"coalesce({_number(c)}, 0.0)"


def _finite(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE ({x}) END)"


def _round(x: str, digits: int) -> str:
    scale = float(10**digits)
    return f"CAST(round_even(({x}) * {scale}, 0) / {scale} AS DOUBLE)"


def _birth_date(c: str) -> str:
    head = f"split_part({c}, ' ', 1)"
    parts = f"string_split_regex({head}, '[-/]')"
    year_first = (
        f"(regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"OR regexp_full_match({head}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}'))"
    )
    day_first = (
        f"(regexp_full_match({head}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
        f"OR regexp_full_match({head}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}'))"
    )
    return (
        f"(CASE WHEN {year_first} AND CAST({parts}[1] AS INTEGER) >= 1 "
        f"THEN TRY_CAST({parts}[1] || '-' || {parts}[2] || '-' || {parts}[3] AS DATE) "
        f"WHEN {day_first} AND CAST({parts}[3] AS INTEGER) >= 1 "
        f"THEN TRY_CAST({parts}[3] || '-' || {parts}[2] || '-' || {parts}[1] AS DATE) END)"
    )


def _age_from(birth: str) -> str:
    as_of = config.AS_OF
    return (
        f"CAST({as_of.year} - year({birth}) - CASE WHEN month({birth}) * 100 + day({birth}) > "
        f"{as_of.month * 100 + as_of.day} THEN 1 ELSE 0 END AS INTEGER)"
    )


def _stored_age(c: str) -> str:
    n = _number(c)
    return f"(CASE WHEN {n} IS NOT NULL AND NOT isinf({n}) THEN TRY_CAST(trunc({n}) AS INTEGER) END)"


def _report_url(player: str, club: str) -> str:
    text = (
        f"(CASE WHEN {club} IS NOT NULL AND {club} <> '' THEN coalesce({player}, '') || ' [' || {club} || ']' "
        f"ELSE coalesce({player}, '') END)"
    )
    return f"{_quote(config.REPORT_URL_PREFIX)} || replace(url_encode({text}), '%2F', '/')"


def _profile_url(pid: str) -> str:
    return f"(CASE WHEN {pid} >= 0 THEN {_quote(config.PROFILE_URL_PREFIX)} || CAST({pid} AS VARCHAR) END)"


def _category(c: str) -> str:
    whens = " ".join(
        f"WHEN {c} IN {_in_list(codes)} THEN {_quote(cat)}" for cat, codes in config.LEAGUE_CATEGORIES.items()
    )
    return f"(CASE {whens} ELSE {_quote(config.OTHER_CATEGORY)} END)"


def _reportable(division: str = "division", mins: str = "mins") -> str:
    return (
        f"coalesce({division} IN {_in_list(config.REPORT_ALL_DIVISIONS)} OR ({division} IN "
        f"{_in_list(config.REPORT_MINUTES_DIVISIONS)} AND {mins} >= {config.REPORT_MIN_MINUTES}), false)"
    )


def _rank(c: str) -> str:
    return (
        f"CAST(CASE WHEN {c} IS NULL OR {c} IN ('Desconhecido', 'Manutenção') THEN 99 "
        f"WHEN contains({c}, 'Primeira Liga') THEN 1 WHEN contains({c}, 'Segunda Liga') THEN 2 "
        f"WHEN contains({c}, 'Estrangeiro') THEN 1 WHEN contains({c}, 'Liga 3') OR contains({c}, 'Liga3') THEN 3 "
        f"WHEN contains({c}, 'CP_') THEN 4 WHEN contains({c}, 'Formação') OR contains({c}, 'Sub23') "
        f"OR contains({c}, 'LigaRev') OR contains({c}, 'sub19') THEN 6 ELSE 5 END AS INTEGER)"
    )


def _family(c: str) -> str:
    low = f"lower({c})"

    def any_of(*needles: str) -> str:
        return " OR ".join(f"contains({low}, {_quote(n)})" for n in needles)

    return (
        f"(CASE WHEN {c} = 'Manutenção' THEN 'Ficou no Plantel' WHEN {c} IS NULL THEN 'Desconhecido' "
        f"WHEN {any_of('desconhecido')} THEN 'Desconhecido' WHEN {any_of('primeira liga')} THEN 'Primeira Liga' "
        f"WHEN {any_of('segunda liga')} THEN 'Segunda Liga' "
        f"WHEN {any_of('formação', 'sub 19', 'sub19', 'juni', 'sub 23', 'sub23', 'ligarev')} THEN 'Formação' "
        f"WHEN {any_of('estrangeiro', 'outras ligas')} THEN 'Estrangeiro' "
        f"WHEN {any_of('cp_', 'cp ', 'campeonato')} THEN 'Campeonato Portugal' "
        f"WHEN {any_of('liga3', 'liga 3')} THEN 'Liga 3' ELSE 'Distritais' END)"
    )


def _youth_side(c: str) -> str:
    return "(" + " OR ".join(f"contains(upper({c}), {_quote(m)})" for m in config.YOUTH_MARKERS) + ")"


# ------------------------------------------------------------ shared steps

_STATS = ", ".join(f"{_clean(c)} AS {c}" for c in config.STAT_COLUMNS)

CURATED_PLAYERS_CTES = f"""
cleaned AS (
  SELECT row_id, player_id, player, club, division, field_position, age AS age_text, birth_date_raw,
         {_STATS}, prev_club, transfer_type, international, top_academy
  FROM players
),
club_max AS (
  SELECT club, max(games) AS club_max_games FROM cleaned WHERE club IS NOT NULL GROUP BY club
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player ORDER BY games DESC, mins DESC, row_id) AS dedup_rank
  FROM cleaned
),
curated AS (
  SELECT r.row_id, r.player_id, r.player, r.club, r.division, r.field_position,
         coalesce({_stored_age('r.age_text')}, {_age_from(_birth_date('r.birth_date_raw'))}) AS age,
         r.games, r.mins, r.goals, r.starts, r.sub_apps, r.yellows, r.second_yellows, r.reds,
         {_round(_finite('r.mins / r.goals'), 2)} AS mins_per_goal,
         CASE WHEN r.club IS NULL THEN 0.0
              ELSE {_round(_finite('(r.mins / (m.club_max_games * 90.0)) * 100.0'), 1)} END AS team_time_pct,
         r.prev_club, r.transfer_type, r.international, r.top_academy,
         {_profile_url('r.player_id')} AS profile_url,
         {_report_url('r.player', 'r.club')} AS report_url
  FROM ranked r LEFT JOIN club_max m ON r.club = m.club
  WHERE r.dedup_rank = 1
),
selection AS (
  SELECT *, player || ' (' || club || ')' AS player_label, {_category('division')} AS league_category
  FROM curated WHERE games >= {config.DEFAULT_MIN_GAMES}
)"""

MARKET_CTES = f"""
kept AS (
  SELECT * FROM market WHERE division IS NULL OR division NOT IN {_in_list(config.MARKET_EXCLUDED_DIVISIONS)}
),
has_current AS (SELECT count(*) > 0 AS f FROM club_division),
current_from_map AS (
  SELECT club, division FROM (
    SELECT club, division, row_number() OVER (PARTITION BY club ORDER BY row_id DESC) AS rn
    FROM club_division WHERE club IS NOT NULL) WHERE rn = 1
),
current_from_market AS (
  SELECT club, division FROM (
    SELECT club, division, row_number() OVER (
      PARTITION BY club ORDER BY CASE WHEN (SELECT f FROM has_current) THEN row_id ELSE -row_id END) AS rn
    FROM kept WHERE club IS NOT NULL) WHERE rn = 1
),
current_map AS (
  SELECT club, division FROM current_from_map
  UNION ALL
  SELECT club, division FROM current_from_market c
  WHERE NOT EXISTS (SELECT 1 FROM current_from_map m WHERE m.club = c.club)
),
has_previous AS (SELECT count(*) > 0 AS f FROM club_division_prev),
previous_map AS (
  SELECT club, division FROM (
    SELECT club, division, row_number() OVER (PARTITION BY club ORDER BY row_id DESC) AS rn
    FROM club_division_prev WHERE club IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT club, division FROM current_map WHERE NOT (SELECT f FROM has_previous)
),
resolved AS (
  SELECT k.*,
    CASE WHEN k.prev_club IS NULL THEN 'Estrangeiro (Not Found: ''None'')'
         WHEN k.prev_club IN ('Manutenção', 'Desconhecido') THEN k.prev_club
         WHEN {_youth_side('k.prev_club')} THEN 'Formação'
         WHEN p.club IS NOT NULL THEN p.division
         ELSE 'Estrangeiro (Not Found: ''' || k.prev_club || ''')' END AS prev_division
  FROM kept k LEFT JOIN previous_map p ON p.club = k.prev_club
),
levels AS (
  SELECT r.*,
    CASE WHEN r.division IS NULL OR regexp_full_match(r.division, '\\s*') THEN c.division ELSE r.division END
      AS current_division
  FROM resolved r LEFT JOIN current_map c ON c.club = r.club
),
ranked_levels AS (
  SELECT *, {_rank('prev_division')} AS prev_rank, {_rank('current_division')} AS current_rank FROM levels
),
classified AS (
  SELECT *,
    CASE WHEN prev_club = 'Manutenção' THEN 'Mantido no Plantel'
         WHEN prev_division IN ('Formação', 'Estrangeiro', 'Primeira Liga', 'Segunda Liga') THEN prev_division
         WHEN prev_rank < current_rank THEN 'Veio de Divisão Superior'
         WHEN prev_rank > current_rank THEN 'Veio de Divisão Inferior'
         ELSE 'Mesma Divisão' END AS transfer_class,
    {_family('prev_division')} AS origin_family
  FROM ranked_levels
),
prepared AS (
  SELECT row_id, player, club, division, prev_club, age, transfer_type, international, top_academy,
         profile_url, scraped_at, prev_division, transfer_class, origin_family
  FROM classified
)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


# ------------------------------------------------------------ scouting

PREPARE_PLAYERS_SQL = _with(CURATED_PLAYERS_CTES, "SELECT * FROM curated")

SCOUTING_SELECTION_SQL = _with(CURATED_PLAYERS_CTES, "SELECT * FROM selection")

PLAYER_RATE_COLUMNS_SQL = _with(
    CURATED_PLAYERS_CTES,
    f"""
SELECT c.row_id, c.club, c.games, c.mins, c.goals,
       {_round(_finite('c.mins / c.goals'), 2)} AS mins_per_goal,
       CASE WHEN c.club IS NULL THEN 0.0
            ELSE {_round(_finite('(c.mins / (m.club_max_games * 90.0)) * 100.0'), 1)} END AS team_time_pct
FROM cleaned c LEFT JOIN club_max m ON c.club = m.club
""",
)

PLAYER_AGE_RESOLUTION_SQL = f"""
SELECT row_id, {_birth_date('birth_date_raw')} AS birth_date,
       coalesce({_stored_age('age')}, {_age_from(_birth_date('birth_date_raw'))}) AS age
FROM players
"""

PLAYER_LINKS_SQL = f"""
SELECT row_id, {_profile_url('player_id')} AS profile_url, {_report_url('player', 'club')} AS report_url
FROM players
"""

DEDUPE_PLAYERS_SQL = _with(
    CURATED_PLAYERS_CTES, "SELECT row_id, player, club, games, mins FROM ranked WHERE dedup_rank = 1"
)

DIVISION_CATEGORIES_SQL = f"""
SELECT division, {_category('division')} AS league_category, count(*) AS rows
FROM players GROUP BY division
"""

HEADLINE_KPIS_SQL = _with(
    CURATED_PLAYERS_CTES,
    """
SELECT count(*) AS players, max(goals) AS max_goals, avg(age) AS mean_age,
       coalesce(sum(goals), 0.0) AS total_goals
FROM selection
""",
)

AGE_BOUNDS_SQL = _with(
    CURATED_PLAYERS_CTES,
    "SELECT count(age) AS known_ages, min(age) AS min_age, max(age) AS max_age FROM selection",
)

TOP_SCORERS_SQL = _with(
    CURATED_PLAYERS_CTES,
    """
SELECT row_number() OVER (ORDER BY goals DESC, row_id) AS position, row_id, player, club, division, age,
       field_position, games, goals, mins_per_goal, profile_url, report_url
FROM selection
""",
)

SCORING_EFFICIENCY_SQL = _with(
    CURATED_PLAYERS_CTES,
    """
SELECT row_number() OVER (ORDER BY mins_per_goal, row_id) AS position, row_id, player, club, division, age,
       field_position, games, mins, goals, mins_per_goal, profile_url, report_url
FROM selection WHERE goals >= 2
""",
)

SQUAD_LISTING_SQL = _with(
    CURATED_PLAYERS_CTES,
    """
SELECT row_number() OVER (ORDER BY games DESC, mins DESC, row_id) AS position, row_id, player, club, division,
       age, games, mins, goals, starts, sub_apps, mins_per_goal, prev_club, transfer_type, profile_url, report_url
FROM selection
""",
)


def _top_per(group: str, order: str, columns: str, where: str, n: int = config.DEFAULT_TOP_N) -> str:
    return _with(
        CURATED_PLAYERS_CTES,
        f"""
SELECT {columns} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {group} ORDER BY {order}) AS INTEGER) AS rank
  FROM selection WHERE {where}
) WHERE rank <= {n}
""",
    )


YOUNG_TOP_MINUTES_SQL = _top_per(
    "division",
    "mins DESC, games DESC, row_id",
    "division, rank, row_id, player, club, age, field_position, games, mins, team_time_pct, profile_url, report_url",
    "age < 23 AND division IS NOT NULL",
)

YOUNG_TOP_GOALS_SQL = _top_per(
    "division",
    "goals DESC, games DESC, mins DESC, row_id",
    "division, rank, row_id, player, club, age, field_position, games, goals, mins_per_goal, profile_url, report_url",
    "age < 23 AND division IS NOT NULL",
)

TOP_SCORERS_PER_DIVISION_SQL = _top_per(
    "division",
    "goals DESC, games DESC, mins DESC, row_id",
    "division, rank, row_id, player, club, age, goals, games, mins, mins_per_goal",
    "division IS NOT NULL",
)

YOUTH_LEADERS_BY_CATEGORY_SQL = _top_per(
    "league_category",
    "mins DESC, games DESC, row_id",
    "league_category, rank, row_id, player, club, division, age, mins",
    "age < 23",
)

PAGINATE_RANKING_SQL = _with(
    CURATED_PLAYERS_CTES,
    """
SELECT position, row_id, player, club, goals, greatest(total - 50, 0) AS remaining FROM (
  SELECT row_number() OVER (ORDER BY goals DESC, row_id) AS position, row_id, player, club, goals,
         count(*) OVER () AS total
  FROM selection
) WHERE position <= 50
""",
)

SCOUTING_FACETS_SQL = _with(
    CURATED_PLAYERS_CTES,
    """
, labelled AS (SELECT *, player || ' (' || club || ')' AS player_label FROM curated),
first_positions AS (
  SELECT field_position, games, mins, row_id FROM (
    SELECT field_position, games, mins, row_id,
           row_number() OVER (PARTITION BY field_position ORDER BY games DESC, mins DESC, row_id) AS rn
    FROM labelled WHERE field_position IS NOT NULL) WHERE rn = 1
)
SELECT 'label' AS facet, value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS ordinal
FROM (SELECT DISTINCT player_label AS value FROM labelled WHERE player_label IS NOT NULL)
UNION ALL
SELECT 'division', value, CAST(row_number() OVER (ORDER BY value) AS INTEGER)
FROM (SELECT DISTINCT division AS value FROM labelled WHERE division IS NOT NULL)
UNION ALL
SELECT 'club', value, CAST(row_number() OVER (ORDER BY value) AS INTEGER)
FROM (SELECT DISTINCT club AS value FROM labelled WHERE club IS NOT NULL)
UNION ALL
SELECT 'position', field_position, CAST(row_number() OVER (ORDER BY games DESC, mins DESC, row_id) AS INTEGER)
FROM first_positions
""",
)

REPORTABLE_PLAYERS_SQL = _with(
    CURATED_PLAYERS_CTES,
    f"SELECT row_id, player, club, division, mins, report_url FROM selection WHERE {_reportable()}",
)

CLUB_COVERAGE_SQL = _with(
    CURATED_PLAYERS_CTES,
    f"""
, counts AS (
  SELECT club, count(*) AS players_observed, count(*) FILTER (WHERE {_reportable()}) AS reports_available
  FROM selection WHERE club IS NOT NULL GROUP BY club
)
SELECT c.club, c.players_observed, c.reports_available, g.lat, g.lon,
       CASE WHEN c.players_observed >= 10 THEN 'green' WHEN c.players_observed >= 3 THEN 'orange' ELSE 'red' END
         AS tier,
       CAST(CASE WHEN c.players_observed >= 10 THEN 8 WHEN c.players_observed >= 3 THEN 6 ELSE 5 END AS INTEGER)
         AS radius
FROM counts c JOIN club_geo g ON g.club = c.club
WHERE g.lat IS NOT NULL AND g.lon IS NOT NULL
""",
)

GEO_COVERAGE_GAPS_SQL = _with(
    CURATED_PLAYERS_CTES,
    """
, counts AS (SELECT club, count(*) AS players FROM curated WHERE club IS NOT NULL GROUP BY club),
geo_status AS (SELECT club, bool_or(lat IS NOT NULL AND lon IS NOT NULL) AS located FROM club_geo GROUP BY club)
SELECT c.club, c.players, CASE WHEN g.club IS NULL THEN 'absent' ELSE 'no_coordinates' END AS reason
FROM counts c LEFT JOIN geo_status g ON g.club = c.club
WHERE g.club IS NULL OR NOT g.located
""",
)

DIVISION_SUMMARY_SQL = _with(
    CURATED_PLAYERS_CTES,
    f"""
SELECT division, count(*) AS players, sum(goals) AS total_goals, sum(mins) AS total_mins, avg(age) AS mean_age,
       count(*) FILTER (WHERE age < 23) AS under_23, count(*) FILTER (WHERE {_reportable()}) AS reportable
FROM curated WHERE division IS NOT NULL GROUP BY division
""",
)

CLUB_SQUAD_SUMMARY_SQL = _with(
    CURATED_PLAYERS_CTES,
    """
SELECT club, count(*) AS players, max(games) AS max_games, sum(mins) AS total_mins, sum(goals) AS total_goals,
       avg(team_time_pct) AS mean_team_time_pct
FROM curated WHERE club IS NOT NULL GROUP BY club
""",
)


def _validation_rows() -> str:
    parts = []
    for c in config.STAT_COLUMNS:
        parts.append(
            f"SELECT {_quote(c)} AS column, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_number(c)} IS NULL) AS unreadable FROM players"
        )
    parts.append(
        "SELECT 'age', count(*), count(*) FILTER (WHERE age IS NULL), "
        f"count(*) FILTER (WHERE age IS NOT NULL AND ({_number('age')} IS NULL OR isinf({_number('age')}))) FROM players"
    )
    parts.append(
        "SELECT 'birth_date_raw', count(*), count(*) FILTER (WHERE birth_date_raw IS NULL), "
        f"count(*) FILTER (WHERE birth_date_raw IS NOT NULL AND {_birth_date('birth_date_raw')} IS NULL) FROM players"
    )
    return "\nUNION ALL\n".join(parts)


VALIDATE_PLAYERS_INPUT_SQL = _validation_rows()

NAMESAKE_COLLISIONS_SQL = """
SELECT player, count(*) AS lines, count(DISTINCT CASE WHEN player_id >= 0 THEN player_id END) AS distinct_ids,
       count(DISTINCT club) AS clubs
FROM players WHERE player IS NOT NULL GROUP BY player
HAVING count(DISTINCT CASE WHEN player_id >= 0 THEN player_id END) >= 2
"""

REPEATED_STAT_LINES_SQL = """
SELECT min(row_id) AS first_row_id, count(*) AS copies, player, club, min(scraped_at) = max(scraped_at) AS same_time
FROM players
GROUP BY player_id, player, club, club_id, division, field_position, age, birth_date_raw, games, mins, goals,
         starts, sub_apps, yellows, second_yellows, reds, prev_club, transfer_type, international, top_academy
HAVING count(*) >= 2
"""

# ------------------------------------------------------------ market

PREPARE_MARKET_SQL = _with(MARKET_CTES, "SELECT * FROM prepared")

CURRENT_DIVISION_MAP_SQL = _with(MARKET_CTES, "SELECT club, division FROM current_map")

PREVIOUS_DIVISION_MAP_SQL = _with(MARKET_CTES, "SELECT club, division FROM previous_map")

RESOLVE_PREVIOUS_DIVISION_SQL = _with(MARKET_CTES, "SELECT row_id, prev_club, prev_division FROM resolved")

TRANSFER_CLASSIFICATION_SQL = _with(
    MARKET_CTES,
    "SELECT row_id, current_division, prev_rank, current_rank, transfer_class, origin_family FROM classified",
)

DIVISION_RANKS_SQL = f"""
SELECT division, {_rank('division')} AS rank FROM (
  SELECT division FROM club_division_prev UNION SELECT division FROM market
)
"""

ORIGIN_FAMILIES_SQL = _with(
    MARKET_CTES,
    f"SELECT prev_division, {_family('prev_division')} AS origin_family FROM (SELECT DISTINCT prev_division FROM resolved)",
)

MARKET_SELECTION_SQL = _with(MARKET_CTES, "SELECT * FROM prepared")

MARKET_FACETS_SQL = _with(
    MARKET_CTES,
    """
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS ordinal FROM (
  SELECT DISTINCT 'division' AS facet, division AS value FROM prepared WHERE division IS NOT NULL
  UNION SELECT DISTINCT 'club', club FROM prepared WHERE club IS NOT NULL
  UNION SELECT DISTINCT 'origin_family', origin_family FROM prepared WHERE origin_family IS NOT NULL
  UNION SELECT DISTINCT 'academy', top_academy FROM prepared WHERE top_academy IS NOT NULL AND top_academy <> 'Não'
)
""",
)

TRANSFER_LIST_SQL = _with(
    MARKET_CTES,
    """
SELECT row_number() OVER (ORDER BY prev_club ASC NULLS LAST, row_id) AS position, row_id, player, club, division,
       prev_club, prev_division, transfer_type, transfer_class, profile_url
FROM prepared
""",
)

TRANSFER_HIGHLIGHTS_SQL = _with(
    MARKET_CTES,
    """
SELECT row_number() OVER (ORDER BY club ASC NULLS LAST, player ASC NULLS LAST, row_id) AS position, row_id, player,
       club, age, prev_club, international, top_academy, profile_url
FROM prepared
WHERE international IS DISTINCT FROM 'Não' OR top_academy IS DISTINCT FROM 'Não'
""",
)

LEAGUE_PEERS_SQL = _with(
    MARKET_CTES,
    """
, busiest AS (
  SELECT club FROM prepared WHERE club IS NOT NULL GROUP BY club ORDER BY count(*) DESC, club LIMIT 3
),
peer_divisions AS (
  SELECT DISTINCT division FROM prepared WHERE club IN (SELECT club FROM busiest) AND division IS NOT NULL
)
SELECT row_id, club, division FROM prepared WHERE division IN (SELECT division FROM peer_divisions)
""",
)

_COHORTS_BODY = """
, cohorts AS (
  SELECT row_id, 'Liga(s) Selecionada(s)' AS cohort, transfer_class, origin_family, prev_division
  FROM prepared WHERE division IN ('CP_SerieA', 'CP_SerieB')
  UNION ALL
  SELECT row_id, 'Média Nacional', transfer_class, origin_family, prev_division FROM prepared
)
"""

COMPARISON_COHORTS_SQL = _with(MARKET_CTES, _COHORTS_BODY + "SELECT * FROM cohorts")

TRANSFER_CLASS_SHARE_SQL = _with(
    MARKET_CTES,
    _COHORTS_BODY
    + """
SELECT cohort, transfer_class, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS pct
FROM cohorts GROUP BY cohort, transfer_class
""",
)

ORIGIN_FAMILY_SHARE_SQL = _with(
    MARKET_CTES,
    _COHORTS_BODY
    + """
SELECT cohort, origin_family, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY cohort) AS pct
FROM cohorts WHERE prev_division IS NOT NULL GROUP BY cohort, origin_family
""",
)

_BENCHMARK_BODY = """
, entries AS (
  SELECT 'Média Nacional' AS cohort, 'transfer_class' AS breakdown, transfer_class AS category FROM prepared
  UNION ALL
  SELECT 'Média Nacional', 'origin_family', origin_family FROM prepared WHERE prev_division IS NOT NULL
),
benchmark AS (
  SELECT cohort, breakdown, category,
         100.0 * count(*) / sum(count(*)) OVER (PARTITION BY cohort, breakdown) AS pct
  FROM entries GROUP BY cohort, breakdown, category
)
"""

ORIGIN_BENCHMARK_SQL = _with(MARKET_CTES, _BENCHMARK_BODY + "SELECT * FROM benchmark")

ORDER_SHARE_CATEGORIES_SQL = _with(
    MARKET_CTES,
    _BENCHMARK_BODY
    + """
SELECT breakdown, category, total_pct,
       CAST(row_number() OVER (PARTITION BY breakdown ORDER BY total_pct, category) AS INTEGER) AS ordinal
FROM (SELECT breakdown, category, sum(pct) AS total_pct FROM benchmark GROUP BY breakdown, category)
""",
)

ORIGIN_BENCHMARK_ALL_CLUBS_SQL = _with(
    MARKET_CTES,
    """
, entries AS (
  SELECT club, division, 'transfer_class' AS breakdown, transfer_class AS category FROM prepared
  UNION ALL
  SELECT club, division, 'origin_family', origin_family FROM prepared WHERE prev_division IS NOT NULL
),
club_cohort AS (
  SELECT club, 'Clube(s) Selecionado(s)' AS cohort, breakdown, category, count(*) AS n
  FROM entries WHERE club IS NOT NULL GROUP BY club, breakdown, category
),
club_divisions AS (
  SELECT DISTINCT club, division FROM prepared WHERE club IS NOT NULL AND division IS NOT NULL
),
league_cohort AS (
  SELECT cd.club, 'Média da Liga' AS cohort, e.breakdown, e.category, count(*) AS n
  FROM club_divisions cd JOIN entries e ON e.division = cd.division
  GROUP BY cd.club, e.breakdown, e.category
),
both_cohorts AS (SELECT * FROM club_cohort UNION ALL SELECT * FROM league_cohort)
SELECT club, cohort, breakdown, category, 100.0 * n / sum(n) OVER (PARTITION BY club, cohort, breakdown) AS pct
FROM both_cohorts
""",
)

ORIGIN_BENCHMARK_ALL_DIVISIONS_SQL = _with(
    MARKET_CTES,
    """
, entries AS (
  SELECT division, 'transfer_class' AS breakdown, transfer_class AS category FROM prepared
  UNION ALL
  SELECT division, 'origin_family', origin_family FROM prepared WHERE prev_division IS NOT NULL
),
national AS (
  SELECT breakdown, category, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY breakdown) AS national_pct
  FROM entries GROUP BY breakdown, category
),
own AS (
  SELECT division, breakdown, category,
         100.0 * count(*) / sum(count(*)) OVER (PARTITION BY division, breakdown) AS pct
  FROM entries WHERE division IS NOT NULL GROUP BY division, breakdown, category
),
divisions AS (SELECT DISTINCT division FROM prepared WHERE division IS NOT NULL)
SELECT d.division, n.breakdown, n.category, coalesce(o.pct, 0.0) AS pct, n.national_pct
FROM divisions d JOIN national n ON true
LEFT JOIN own o ON o.division = d.division AND o.breakdown = n.breakdown AND o.category = n.category
""",
)

DIVISION_TRANSFER_FLOW_SQL = _with(
    MARKET_CTES,
    """
SELECT division, origin_family, count(*) AS rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY division) AS pct
FROM prepared WHERE division IS NOT NULL GROUP BY division, origin_family
""",
)

CLUB_RECRUITMENT_PROFILE_SQL = _with(
    MARKET_CTES,
    """
SELECT club, count(*) AS squad_rows,
  count(*) FILTER (WHERE transfer_class = 'Mantido no Plantel') AS stayed,
  count(*) FILTER (WHERE transfer_class = 'Veio de Divisão Superior') AS from_higher,
  count(*) FILTER (WHERE transfer_class = 'Veio de Divisão Inferior') AS from_lower,
  count(*) FILTER (WHERE transfer_class = 'Mesma Divisão') AS same_level,
  count(*) FILTER (WHERE transfer_class = 'Formação') AS from_youth,
  count(*) FILTER (WHERE transfer_class = 'Estrangeiro') AS from_abroad,
  count(*) FILTER (WHERE transfer_class IN ('Primeira Liga', 'Segunda Liga')) AS from_top_tiers,
  count(*) FILTER (WHERE international IS DISTINCT FROM 'Não' OR top_academy IS DISTINCT FROM 'Não') AS highlights
FROM prepared WHERE club IS NOT NULL GROUP BY club
""",
)

FEEDER_CLUBS_PER_DIVISION_SQL = _with(
    MARKET_CTES,
    """
SELECT division, rank, prev_club, players FROM (
  SELECT division, prev_club, count(*) AS players,
         CAST(row_number() OVER (PARTITION BY division ORDER BY count(*) DESC, prev_club) AS INTEGER) AS rank
  FROM prepared
  WHERE division IS NOT NULL AND prev_club IS NOT NULL AND prev_club NOT IN ('Manutenção', 'Desconhecido')
  GROUP BY division, prev_club
) WHERE rank <= 5
""",
)

UNMAPPED_PREVIOUS_CLUBS_SQL = _with(
    MARKET_CTES,
    """
SELECT prev_club, count(*) AS rows, count(DISTINCT club) AS clubs
FROM resolved WHERE starts_with(prev_division, 'Estrangeiro (Not Found:')
GROUP BY prev_club
""",
)

CLUB_MAP_CONFLICTS_SQL = """
SELECT 'current' AS source, club, count(*) AS rows, count(DISTINCT division) AS divisions,
       arg_max(division, row_id) AS winning_division
FROM club_division WHERE club IS NOT NULL GROUP BY club HAVING count(*) >= 2
UNION ALL
SELECT 'previous', club, count(*), count(DISTINCT division), arg_max(division, row_id)
FROM club_division_prev WHERE club IS NOT NULL GROUP BY club HAVING count(*) >= 2
"""

PROMOTED_RELEGATED_CLUBS_SQL = _with(
    MARKET_CTES,
    f"""
SELECT club, previous_division, current_division, prev_rank, current_rank,
       CASE WHEN current_rank < prev_rank THEN 'up' WHEN current_rank > prev_rank THEN 'down' ELSE 'level' END
         AS movement
FROM (
  SELECT p.club, p.division AS previous_division, c.division AS current_division,
         {_rank('p.division')} AS prev_rank, {_rank('c.division')} AS current_rank
  FROM previous_map p JOIN current_map c ON c.club = p.club
  WHERE p.division IS NOT NULL AND c.division IS NOT NULL AND p.division <> c.division
)
""",
)

MARKET_SCOUTING_RECONCILE_SQL = """
WITH s AS (SELECT player, club, count(*) AS stat_lines FROM players
           WHERE player IS NOT NULL AND club IS NOT NULL GROUP BY player, club),
     m AS (SELECT player, club, count(*) AS squad_rows FROM market
           WHERE player IS NOT NULL AND club IS NOT NULL GROUP BY player, club)
SELECT coalesce(s.player, m.player) AS player, coalesce(s.club, m.club) AS club,
       coalesce(s.stat_lines, 0) AS stat_lines, coalesce(m.squad_rows, 0) AS squad_rows
FROM s FULL OUTER JOIN m ON s.player = m.player AND s.club = m.club
"""

# ------------------------------------------------------------ maintained tables, sources and exports

# The curated table however it is maintained (rebuilt, merged in batches or
# kept current by a stream) equals the curated players.
REFRESH_PLAYERS_SNAPSHOT_SQL = PREPARE_PLAYERS_SQL
UPSERT_PLAYERS_BATCH_SQL = PREPARE_PLAYERS_SQL
STREAM_PLAYERS_REFRESH_SQL = PREPARE_PLAYERS_SQL
STREAM_CLUB_COVERAGE_SQL = CLUB_COVERAGE_SQL
STREAM_MARKET_REFRESH_SQL = PREPARE_MARKET_SQL

STREAM_TRANSFER_CLASS_COUNTS_SQL = _with(
    MARKET_CTES,
    "SELECT club, transfer_class, count(*) AS rows FROM prepared WHERE club IS NOT NULL GROUP BY club, transfer_class",
)

EXPORT_REPORT_SQL = SQUAD_LISTING_SQL

LOAD_PLAYERS_WITH_FALLBACK_SQL = "SELECT * FROM players"

LOAD_MARKET_WITH_FALLBACK_SQL = "SELECT * FROM market"


def _count_of(sql: str) -> str:
    return f"SELECT count(*) FROM ({sql.strip()})"


SCOUTING_REPORTS_EXPORT_SQL = f"""
SELECT 'headline_kpis' AS report, CAST(1 AS BIGINT) AS rows
UNION ALL SELECT 'top_scorers', ({_count_of(TOP_SCORERS_SQL)})
UNION ALL SELECT 'scoring_efficiency', ({_count_of(SCORING_EFFICIENCY_SQL)})
UNION ALL SELECT 'squad_listing', ({_count_of(SQUAD_LISTING_SQL)})
UNION ALL SELECT 'young_top_minutes', ({_count_of(YOUNG_TOP_MINUTES_SQL)})
UNION ALL SELECT 'young_top_goals', ({_count_of(YOUNG_TOP_GOALS_SQL)})
UNION ALL SELECT 'club_coverage', ({_count_of(CLUB_COVERAGE_SQL)})
"""

MARKET_REPORTS_EXPORT_SQL = f"""
SELECT 'origin_benchmark' AS report, ({_count_of(ORIGIN_BENCHMARK_SQL)}) AS rows
UNION ALL SELECT 'transfer_list', ({_count_of(TRANSFER_LIST_SQL)})
UNION ALL SELECT 'transfer_highlights', ({_count_of(TRANSFER_HIGHLIGHTS_SQL)})
"""

# ------------------------------------------------------------ further summaries

CLUB_AGE_PROFILE_SQL = _with(
    CURATED_PLAYERS_CTES,
    """
SELECT club, count(*) AS players, count(age) AS known_ages, avg(age) AS mean_age,
       count(*) FILTER (WHERE age < 23) AS under_23,
       CASE WHEN count(age) > 0 THEN 100.0 * count(*) FILTER (WHERE age < 23) / count(age) END AS under_23_share
FROM curated WHERE club IS NOT NULL GROUP BY club
""",
)

TRANSFER_TYPE_MIX_SQL = _with(
    MARKET_CTES,
    """
SELECT division, transfer_type, count(*) AS rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY division) AS pct
FROM prepared WHERE division IS NOT NULL GROUP BY division, transfer_type
""",
)

# ------------------------------------------------------------ careers and comparisons

PLAYER_SEASON_TOTALS_SQL = f"""
WITH latest AS (
  SELECT player_id, player, club, scraped_at, row_id, {_clean('games')} AS games, {_clean('mins')} AS mins,
         {_clean('goals')} AS goals,
         row_number() OVER (PARTITION BY player_id, trim(club, ' ') ORDER BY scraped_at DESC, row_id DESC) AS age_rank,
         row_number() OVER (PARTITION BY player_id ORDER BY scraped_at DESC, row_id DESC) AS last_rank
  FROM players WHERE player_id >= 0
), totals AS (
  SELECT player_id, count(*) AS clubs, sum(games) AS games, sum(mins) AS mins, sum(goals) AS goals
  FROM latest WHERE age_rank = 1 GROUP BY player_id
)
SELECT t.player_id, l.player, l.club AS last_club, t.clubs, t.games, t.mins, t.goals,
       {_round(_finite('t.mins / t.goals'), 2)} AS mins_per_goal
FROM totals t JOIN latest l ON l.player_id = t.player_id AND l.last_rank = 1
"""

IN_SEASON_MOVES_SQL = """
WITH first_copies AS (
  SELECT * FROM players WHERE player_id >= 0 AND club IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY player_id, player, club, club_id, division, field_position, age, birth_date_raw, games, mins, goals,
                 starts, sub_apps, yellows, second_yellows, reds, prev_club, transfer_type, international, top_academy
    ORDER BY scraped_at, row_id) = 1
), steps AS (
  SELECT player_id, club, scraped_at, row_id,
         lag(club) OVER (PARTITION BY player_id ORDER BY scraped_at, row_id) AS from_club
  FROM first_copies
)
SELECT player_id, CAST(row_number() OVER (PARTITION BY player_id ORDER BY scraped_at, row_id) AS INTEGER) AS move,
       from_club, club AS to_club, scraped_at AS seen_at
FROM steps WHERE trim(from_club, ' ') <> trim(club, ' ')
"""

SQUAD_LAST_STATS_SQL = f"""
SELECT m.row_id, m.player, m.club, p.row_id AS stat_row_id, p.club AS stat_club, p.scraped_at AS seen_at,
       CASE WHEN p.row_id IS NOT NULL THEN {_clean('p.games')} END AS games,
       CASE WHEN p.row_id IS NOT NULL THEN {_clean('p.mins')} END AS mins,
       CASE WHEN p.row_id IS NOT NULL THEN {_clean('p.goals')} END AS goals
FROM market m LEFT JOIN players p ON p.player = m.player AND p.scraped_at < m.scraped_at
QUALIFY row_number() OVER (PARTITION BY m.row_id ORDER BY p.scraped_at DESC NULLS LAST, p.row_id DESC NULLS LAST) = 1
"""

NEARBY_SCOUTING_SQL = f"""
WITH coverage AS ({CLUB_COVERAGE_SQL}),
located AS (SELECT * FROM coverage WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
clubs AS (SELECT DISTINCT club, players_observed, reports_available FROM located),
near AS (
  SELECT DISTINCT a.club, b.club AS other FROM located a JOIN located b ON a.club <> b.club
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 25
)
SELECT c.club, count(o.club) AS nearby_clubs,
       CAST(c.players_observed + coalesce(sum(o.players_observed), 0) AS BIGINT) AS players,
       CAST(c.reports_available + coalesce(sum(o.reports_available), 0) AS BIGINT) AS reports
FROM clubs c LEFT JOIN near n ON n.club = c.club LEFT JOIN clubs o ON o.club = n.other
GROUP BY c.club, c.players_observed, c.reports_available
"""

_FILTERS = config.YOUNG_ATTACKERS

FILTER_OPTION_COUNTS_SQL = _with(
    CURATED_PLAYERS_CTES,
    f"""
, keyed AS (
  SELECT *, player || ' (' || club || ')' AS player_label, {_category('division')} AS league_category FROM curated
), busiest AS (
  SELECT club FROM curated WHERE club IS NOT NULL GROUP BY club ORDER BY count(*) DESC, club LIMIT 20
), tested AS (
  SELECT *, league_category IN {_in_list(_FILTERS.categories)} AS in_category,
         coalesce(division IN {_in_list(_FILTERS.divisions)}, false) AS in_division,
         coalesce(club IN (SELECT club FROM busiest), false) AS in_club,
         coalesce(field_position IN {_in_list(_FILTERS.positions)}, false) AS in_position
  FROM keyed
  WHERE player_label IN (SELECT player_label FROM keyed WHERE goals >= 1 AND player_label IS NOT NULL)
    AND (age IS NULL OR age BETWEEN {_FILTERS.age_range[0]} AND {_FILTERS.age_range[1]})
    AND games >= {_FILTERS.min_games}
), options AS (
  SELECT 'category' AS facet, league_category AS value, in_category AS chosen FROM tested
  WHERE in_division AND in_club AND in_position
  UNION ALL SELECT 'division', division, in_division FROM tested WHERE in_category AND in_club AND in_position
  UNION ALL SELECT 'club', club, in_club FROM tested WHERE in_category AND in_division AND in_position
  UNION ALL SELECT 'position', field_position, in_position FROM tested WHERE in_category AND in_division AND in_club
)
SELECT facet, value, count(*) AS players, bool_or(chosen) AS chosen
FROM options WHERE value IS NOT NULL GROUP BY facet, value
""",
)

RANKING_PAGES_SQL = f"""
WITH ranking AS ({TOP_SCORERS_SQL})
SELECT CAST((position - 1) // 50 + 1 AS BIGINT) AS page, count(*) AS rows, arg_min(row_id, position) AS first_row_id,
       arg_min(goals, position) AS first_goals, arg_max(row_id, position) AS last_row_id,
       arg_max(goals, position) AS last_goals
FROM ranking GROUP BY 1
"""


def _coverage_counts(where: str) -> str:
    counts = f"""
SELECT club, count(*) AS players, count(*) FILTER (WHERE {_reportable()}) AS reports
FROM selection WHERE club IS NOT NULL GROUP BY club"""
    return _with(f"players AS (SELECT * FROM main.players WHERE {where}),\n{CURATED_PLAYERS_CTES.strip()}", counts)


def _tier(players: str) -> str:
    return f"CASE WHEN {players} >= 10 THEN 'green' WHEN {players} >= 3 THEN 'orange' WHEN {players} > 0 THEN 'red' END"


CLUB_COVERAGE_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT coalesce(a.club, b.club) AS club, coalesce(b.players, 0) AS players_before, coalesce(a.players, 0) AS players_after,
         coalesce(b.reports, 0) AS reports_before, coalesce(a.reports, 0) AS reports_after,
         {_tier('b.players')} AS tier_before, {_tier('a.players')} AS tier_after
  FROM ({_coverage_counts("scraped_at < '2026-06-01 00:00:00'")}) b
  FULL JOIN ({_coverage_counts('true')}) a ON a.club = b.club)
WHERE players_before <> players_after OR reports_before <> reports_after
"""

MONTHLY_RANKING_HISTORY_SQL = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2025-07-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
), lines AS (
  SELECT row_id, player, club, scraped_at, {_clean('games')} AS games, {_clean('mins')} AS mins, {_clean('goals')} AS goals
  FROM players
), kept AS (
  SELECT month, row_id, player, club, games, mins, goals
  FROM months JOIN lines ON scraped_at < month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY month, player ORDER BY games DESC, mins DESC, row_id) = 1
), ranked AS (
  SELECT month, row_number() OVER (PARTITION BY month ORDER BY goals DESC, row_id) AS position, row_id, player, club, goals
  FROM kept WHERE games >= {config.DEFAULT_MIN_GAMES}
)
SELECT r.*, b.position AS previous_position FROM ranked r
LEFT JOIN ranked b ON b.month + INTERVAL 1 MONTH = r.month AND b.player IS NOT DISTINCT FROM r.player
"""

PLAYER_PEER_STANDING_SQL = _with(
    CURATED_PLAYERS_CTES,
    """
, rated AS (
  SELECT row_id, field_position, league_category, goals * 90 / mins AS goals_per_90, team_time_pct,
         count(*) OVER (PARTITION BY field_position, league_category) - 1 AS peers
  FROM selection WHERE mins > 0 AND field_position IS NOT NULL
)
SELECT row_id, field_position, league_category, peers, goals_per_90,
       CASE WHEN peers > 0 THEN 100.0 * (rank() OVER (
         PARTITION BY field_position, league_category ORDER BY goals_per_90) - 1) / peers END AS goals_standing,
       CASE WHEN peers > 0 THEN 100.0 * (rank() OVER (
         PARTITION BY field_position, league_category ORDER BY team_time_pct) - 1) / peers END AS time_standing
FROM rated
""",
)

SCOUTING_SELECTION_FILTERED_SQL = _with(
    CURATED_PLAYERS_CTES,
    f"""
, keyed AS (
  SELECT *, player || ' (' || club || ')' AS player_label, {_category('division')} AS league_category FROM curated
)
SELECT * FROM keyed
WHERE player_label IN (SELECT player_label FROM keyed WHERE goals >= 1 AND player_label IS NOT NULL)
  AND league_category IN {_in_list(_FILTERS.categories)} AND division IN {_in_list(_FILTERS.divisions)}
  AND club IN (SELECT club FROM curated WHERE club IS NOT NULL GROUP BY club ORDER BY count(*) DESC, club LIMIT 20)
  AND field_position IN {_in_list(_FILTERS.positions)} AND games >= {_FILTERS.min_games}
  AND (age IS NULL OR age BETWEEN {_FILTERS.age_range[0]} AND {_FILTERS.age_range[1]})
""",
)

_BUSIEST = "SELECT club FROM prepared WHERE club IS NOT NULL GROUP BY club ORDER BY count(*) DESC, club LIMIT"

MARKET_SELECTION_FILTERED_SQL = _with(
    MARKET_CTES,
    f"""
, choices AS (SELECT unnest(['Sim', 'Não', 'Sim+Não']) AS choice)
SELECT choice, p.* FROM prepared p CROSS JOIN choices
WHERE division IN {_in_list(config.UPPER_DIVISIONS.divisions)} AND club IN ({_BUSIEST} 20)
  AND origin_family IN {_in_list(config.UPPER_DIVISIONS.origin_families)} AND top_academy <> 'Não'
  AND CASE choice WHEN 'Sim' THEN international IS DISTINCT FROM 'Não' WHEN 'Não' THEN international = 'Não' ELSE true END
""",
)

ORIGIN_BENCHMARK_FOR_CLUBS_SQL = _with(
    MARKET_CTES,
    f"""
, chosen AS (SELECT * FROM prepared WHERE club IN ({_BUSIEST} 3)),
cohorts AS (
  SELECT 'Clube(s) Selecionado(s)' AS cohort, transfer_class, origin_family, prev_division FROM chosen
  UNION ALL
  SELECT 'Média da Liga', transfer_class, origin_family, prev_division FROM prepared
  WHERE division IN (SELECT division FROM chosen WHERE division IS NOT NULL)
), entries AS (
  SELECT cohort, 'transfer_class' AS breakdown, transfer_class AS category FROM cohorts
  UNION ALL SELECT cohort, 'origin_family', origin_family FROM cohorts WHERE prev_division IS NOT NULL
)
SELECT cohort, breakdown, category, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY cohort, breakdown) AS pct
FROM entries GROUP BY cohort, breakdown, category
""",
)
