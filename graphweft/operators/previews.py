"""Result previews in long format, with one row per cell."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from graphweft.functions.sql_text import quoted


def preview_cells(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Unpivot the first `n` rows, ordered by their unique `keys`, to (position, column_name, value).

    Values are cast to strings. Each task keeps only its top `n` rows, which avoids a global sort.
    """
    map_entries = ", ".join(
        f"{quoted(name)}, CAST(shown.`{name}` AS STRING)" for name in df.columns
    )
    top_rows = (
        df.orderBy(*keys)
        .limit(n)
        .select(struct(struct(*keys), struct("*")).alias("entry"))
    )
    numbered = top_rows.selectExpr(
        "posexplode(sort_array(collect_list(entry)).col2) AS (place, shown)"
    )
    return numbered.selectExpr(
        "place + 1L AS position", f"explode(map({map_entries})) AS (column_name, value)"
    )
