"""Sources: raw load tables and saved HTML pages."""

from matchday.sources.pages import read_pages
from matchday.sources.tables import (
    PAGE_FILES,
    PLAYER_MEASURES,
    RAW_MATCHES,
    RAW_PLAYER_STATS,
    RAW_TEAM_STATS,
    page_files,
    raw_matches,
    raw_player_stats,
    raw_team_stats,
    read_table,
)

__all__ = [
    "read_pages",
    "PAGE_FILES",
    "PLAYER_MEASURES",
    "RAW_MATCHES",
    "RAW_PLAYER_STATS",
    "RAW_TEAM_STATS",
    "page_files",
    "raw_matches",
    "raw_player_stats",
    "raw_team_stats",
    "read_table",
]
