"""Column -> Column scalar functions; all are native Spark expressions (no Python UDFs)."""

from panelkit.functions.scalar import (
    capped_ratio,
    clip,
    division_from_number,
    division_from_text,
    great_circle_km,
    is_calendar_yyyymmdd,
    log_stock,
    macro_region,
    month_keys,
    normalize_id,
    per_capita,
    point_xy,
    to_number,
    year_of,
)
from panelkit.functions.sectors import (
    JOBS_RULES,
    OVERWRITE_RULES,
    REGISTRY_RULES,
    SECTORS,
    sector,
    sector_overwrite,
)

__all__ = [
    "JOBS_RULES", "OVERWRITE_RULES", "REGISTRY_RULES", "SECTORS",
    "capped_ratio", "clip", "division_from_number", "division_from_text", "great_circle_km",
    "is_calendar_yyyymmdd", "log_stock", "macro_region", "month_keys", "normalize_id",
    "per_capita", "point_xy", "sector", "sector_overwrite", "to_number", "year_of",
]
