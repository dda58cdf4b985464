"""Column -> Column helpers used by the table builders and reports."""

from pregame.functions.scalar import (
    SPREAD_BANDS,
    game_key,
    greater_flag,
    implied_probability,
    nan_to_null,
    parse_round,
    pick_by_flag,
    recent_form_band,
    rest_band,
    safe_ratio,
    sign_band,
    spread_band,
    tenth_bin,
)

__all__ = [
    "SPREAD_BANDS",
    "game_key",
    "greater_flag",
    "implied_probability",
    "nan_to_null",
    "parse_round",
    "pick_by_flag",
    "recent_form_band",
    "rest_band",
    "safe_ratio",
    "sign_band",
    "spread_band",
    "tenth_bin",
]
