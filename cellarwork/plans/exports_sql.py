"""DuckDB reference SQL for the expected contents of the clean table's CSV export."""

from cellarwork.columns import CLEAN_COLUMNS
from cellarwork.plans.cleaning_sql import WITH_CLEAN

_READ_BACK = ", ".join(
    name if name.startswith(("points", "price")) else f"nullif({name}, '') AS {name}"
    for name in CLEAN_COLUMNS
)

EXPORTED_TABLE = f"{WITH_CLEAN} SELECT review_id, {_READ_BACK} FROM clean"
