"""Rule tables and defaults.

Every rule that decides a result is data here, so a caller can pass another
table without touching the operators.  Division codes, labels and thresholds
are the values the scouting department works with; they are case-sensitive
and matched exactly unless a rule says "contains".
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# League category of each division code (exact match); anything else,
# null and blank included, is OTHER_CATEGORY.
LEAGUE_CATEGORIES: dict[str, tuple[str, ...]] = {
    "Liga Nacional": (
        "CP_SerieA", "CP_SerieB", "CP_SerieC", "CP_SerieD", "Liga3_SerieA", "Liga3_SerieB",
    ),
    "1ª Divisão Distrital": (
        "Braga", "Leiria", "Coimbra", "Vila_Real", "Algarve", "Aveiro", "Castelo_Branco",
        "Porto", "Lisboa", "Viseu", "Setubal", "Santarem", "Braganca", "Beja", "Evora",
        "Viana_Castelo", "Guarda", "Portalegre", "Madeira", "Acores",
    ),
    "2ª Divisão Distrital": (
        "II_Lisboa_Serie1", "II_Lisboa_Serie2", "II_Porto_Serie1", "II_Porto_Serie2",
        "II_Porto_Serie3", "II_Algarve", "II_Aveiro", "II_Beja", "II_Braga_SerieA",
        "II_Braga_SerieB", "II_Braga_SerieC", "II_Coimbra", "II_Evora", "II_Guarda",
        "II_Leiria", "II_Santarem", "II_Setubal", "II_Viana_Castelo", "II_Viseu",
    ),
    "Ligas Formação": (
        "LigaRev_SerieNorte", "LigaRev_SerieSul", "Sub23-SerieNorte", "Sub23-SerieSul",
        "I_sub19_SerieNorte", "I_sub19_SerieSul", "II_sub19-SerieA", "II_sub19-SerieB",
        "II_sub19-SerieC", "II_sub19-SerieD",
    ),
    "Estrangeiro": ("National_I", "Copinha"),
}
OTHER_CATEGORY = "Outro"

# Headers of the columns in season exports, the preferred one first.  An export
# without a name header has the names in its third, unnamed column.
SHARED_HEADERS: dict[str, tuple[str, ...]] = {
    "player": ("Jogador", "Unnamed: 2"),
    "club": ("Equipa",),
    "division": ("Divisao",),
    "prev_club": ("Clube_Anterior",),
    "age": ("Idade",),
    "transfer_type": ("Tipo_Transferencia",),
    "international": ("Internacional",),
    "top_academy": ("Formacao_Topo",),
}
PLAYER_HEADERS: dict[str, tuple[str, ...]] = SHARED_HEADERS | {
    "player_id": ("Jogador_ID",),
    "club_id": ("Equipa_ID",),
    "field_position": ("Posição", "Posicao"),
    "birth_date_raw": ("Data Nascimento", "Data_Nascimento"),
    "games": ("J",),
    "mins": ("M",),
    "goals": ("GM",),
    "starts": ("T",),
    "sub_apps": ("SU",),
    "yellows": ("A",),
    "second_yellows": ("AA",),
    "reds": ("V",),
}
SQUAD_HEADERS: dict[str, tuple[str, ...]] = SHARED_HEADERS | {"profile_url": ("Perfil Jogador",)}

# Report eligibility: every player of the national leagues, and players with
# at least REPORT_MIN_MINUTES in the second list.
REPORT_ALL_DIVISIONS: tuple[str, ...] = (
    "CP_SerieA", "CP_SerieB", "CP_SerieC", "CP_SerieD", "Liga3_SerieA", "Liga3_SerieB",
)
REPORT_MINUTES_DIVISIONS: tuple[str, ...] = (
    "Aveiro", "Lisboa", "Porto", "Sub23-SerieNorte", "Sub23-SerieSul",
    "LigaRev_SerieNorte", "LigaRev_SerieSul",
)
REPORT_MIN_MINUTES = 300.0

# Divisions left out of the transfer market (foreign cup and league feeds).
MARKET_EXCLUDED_DIVISIONS: tuple[str, ...] = ("Copinha", "National1")

# Previous-club sentinels written by the scraper.
STAYED = "Manutenção"
UNKNOWN = "Desconhecido"
NOT_ANSWERED = "Não"

# Upper-cased substrings of a previous club that mark a youth or reserve side.
YOUTH_MARKERS: tuple[str, ...] = (
    " [B]", " B ", " [C]", " C ", "SUB", "JUN", "S19", "S23", "S17", "B]",
)
YOUTH_DIVISION = "Formação"
NOT_FOUND_TEMPLATE = "Estrangeiro (Not Found: '{}')"
NOT_FOUND_PREFIX = "Estrangeiro (Not Found:"

# Recruitment classes.
CLASS_STAYED = "Mantido no Plantel"
CLASS_FROM_HIGHER = "Veio de Divisão Superior"
CLASS_FROM_LOWER = "Veio de Divisão Inferior"
CLASS_SAME_LEVEL = "Mesma Divisão"
# Previous divisions that are a recruitment class of their own.
NAMED_ORIGIN_CLASSES: tuple[str, ...] = ("Formação", "Estrangeiro", "Primeira Liga", "Segunda Liga")

# Benchmark cohort names.
COHORT_CLUBS = "Clube(s) Selecionado(s)"
COHORT_DIVISIONS = "Liga(s) Selecionada(s)"
COHORT_NATIONAL = "Média Nacional"
COHORT_LEAGUE = "Média da Liga"

# International-history filter choices.
INTERNATIONAL_YES = "Sim"
INTERNATIONAL_NO = "Não"

# Coverage tiers for the club map: (players observed at least, tier, radius).
COVERAGE_TIERS: tuple[tuple[int, str, int], ...] = ((10, "green", 8), (3, "orange", 6))
COVERAGE_FALLBACK_TIER: tuple[str, int] = ("red", 5)

# Link prefixes (placeholders for the external profile site and report form).
PROFILE_URL_PREFIX = "https://example.org/player?id="
REPORT_URL_PREFIX = "https://example.org/report?entry="

# Stat columns cleaned to numbers, and the reference date for ages.
STAT_COLUMNS: tuple[str, ...] = (
    "games", "mins", "goals", "starts", "sub_apps", "yellows", "second_yellows", "reds",
)
AS_OF = _dt.date(2025, 7, 1)
YOUTH_AGE_LIMIT = 23
DEFAULT_MIN_GAMES = 5.0
DEFAULT_TOP_N = 10


@dataclass(frozen=True)
class ScoutingFilters:
    """Scouting sidebar selections; empty lists mean "no filter"."""

    labels: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    divisions: tuple[str, ...] = ()
    clubs: tuple[str, ...] = ()
    positions: tuple[str, ...] = ()
    age_range: tuple[int, int] | None = None
    min_games: float = DEFAULT_MIN_GAMES


@dataclass(frozen=True)
class MarketFilters:
    """Market selections; empty lists mean "no filter"."""

    divisions: tuple[str, ...] = ()
    clubs: tuple[str, ...] = ()
    origin_families: tuple[str, ...] = ()
    academies: tuple[str, ...] = ()
    international: tuple[str, ...] = ()


# Named selections.
YOUNG_ATTACKERS = ScoutingFilters(
    categories=("Liga Nacional", "1ª Divisão Distrital", OTHER_CATEGORY),
    divisions=(
        "CP_SerieA", "CP_SerieB", "CP_SerieC", "CP_SerieD", "Aveiro", "Braga", "Lisboa", "Porto", "Viseu",
        "Taca_Regional", "II_Porto_Serie1",
    ),
    positions=("Médio", "Avançado"),
    age_range=(17, 23),
    min_games=10,
)
UPPER_DIVISIONS = MarketFilters(
    divisions=LEAGUE_CATEGORIES["Liga Nacional"] + LEAGUE_CATEGORIES["1ª Divisão Distrital"],
    origin_families=("Campeonato Portugal", "Distritais", "Estrangeiro", "Formação"),
)


@dataclass(frozen=True)
class LinkPrefixes:
    profile: str = PROFILE_URL_PREFIX
    report: str = REPORT_URL_PREFIX


@dataclass(frozen=True)
class CurationSettings:
    """Parameters of the curated players table."""

    as_of: _dt.date = AS_OF
    links: LinkPrefixes = field(default_factory=LinkPrefixes)
    dedup_key: str = "player"
