"""The silver build: parse, validate, enrich and quarantine in one lazy plan.

Every non-blank landed line ends up in exactly one of two frames:

* ``enriched``: accepted events with product and user attributes, 19
  columns in contract order;
* ``rejected``: every other line, with all the reasons that hold, joined by
  commas in a fixed order, and the raw text kept for replay.

Reasons, in order: ``malformed_json`` (not a JSON object; then the only
reason), ``invalid_field`` (event_id, event_type or a valid timestamp
missing, or quantity / price_paid present but not a number),
``date_mismatch`` (the folder day is not the event day or the day after),
``unknown_product`` and ``unknown_user`` (key missing, not an integer, or
not in the dimension).

The plan reads the lines once and joins both dimensions by broadcast when
they are provably small, so building it shuffles no events.
"""

from __future__ import annotations

from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.operators.enrich import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, dimension_stats, join_dimension
from silverline.operators.parse import MAX_LAG_DAYS, parse_events
from silverline.schemas import ENRICHED_COLUMNS, REJECTED_COLUMNS

REASONS = ("malformed_json", "invalid_field", "date_mismatch", "unknown_product", "unknown_user")

# The same rules as one DuckDB statement over the relations event_lines,
# products and users: every non-blank line with its output columns and
# rejection_reason. Tests hold the Spark build to it.
TAGGED_LINES_SQL = Path(__file__).with_name("tagged_lines.sql").read_text()

ENRICHED_SQL = (f"SELECT {', '.join(ENRICHED_COLUMNS)} FROM ({TAGGED_LINES_SQL}) "
                "WHERE rejection_reason IS NULL")

REJECTED_SQL = (f"SELECT {', '.join(REJECTED_COLUMNS)} FROM ({TAGGED_LINES_SQL}) "
                "WHERE rejection_reason IS NOT NULL")

# Accepted events, one per event_id: the copy from the least line wins.
EVENTS_SQL = (
    f"SELECT {', '.join(ENRICHED_COLUMNS)} FROM ("
    "SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY source_file, line_no) AS copy_no "
    f"FROM ({TAGGED_LINES_SQL}) WHERE rejection_reason IS NULL) WHERE copy_no = 1"
)


def over_events(sql: str) -> str:
    """A statement over the relation ``events`` made whole over the landed tables."""
    return f"WITH events AS ({EVENTS_SQL})\nSELECT * FROM (\n{sql}\n)"


def over_enriched(sql: str) -> str:
    """A statement over ``enriched`` (accepted rows, copies included) made whole."""
    return f"WITH enriched AS ({ENRICHED_SQL})\nSELECT * FROM (\n{sql}\n)"


def over_tagged(sql: str) -> str:
    """A statement over ``tagged`` (every non-blank line, reason null if accepted) made whole."""
    return f"WITH tagged AS ({TAGGED_LINES_SQL})\nSELECT * FROM (\n{sql}\n)"


def rejection_reason() -> F.Column:
    """Comma-joined reasons of a tagged row; null when the row is accepted."""
    joined = F.concat_ws(
        ",",
        F.when(F.col("_invalid"), F.lit("invalid_field")),
        F.when(F.col("_date_mismatch"), F.lit("date_mismatch")),
        F.when(F.col("_product_found").isNull(), F.lit("unknown_product")),
        F.when(F.col("_user_found").isNull(), F.lit("unknown_user")),
    )
    return F.when(F.col("_malformed"), F.lit("malformed_json")).when(joined != "", joined)


@dataclass
class SilverBuild:
    """The tagged frame of a silver build and the views derived from it.

    ``tagged`` holds one row per non-blank line with every output column,
    the line's origin (``source_file``, ``line_no``, ``dt``, ``raw_line``)
    and ``rejection_reason`` (null when accepted).
    """

    tagged: DataFrame

    def accepted(self) -> DataFrame:
        """Accepted rows with the origin columns still attached."""
        return self.tagged.where(F.col("rejection_reason").isNull())

    def enriched(self) -> DataFrame:
        """The enriched table: accepted events, copies included."""
        return self.accepted().select(*ENRICHED_COLUMNS)

    def rejected(self) -> DataFrame:
        """The quarantine table: every non-accepted line with its reasons."""
        return self.tagged.where(F.col("rejection_reason").isNotNull()).select(*REJECTED_COLUMNS)

    def events(self, *more: str) -> DataFrame:
        """Accepted events, one per event_id, with ``more`` columns of ``tagged`` after the contract's.

        Copies of an event are normally identical; when they are not, the
        copy from the least (source_file, line_no) line wins. The filter on
        ``row_number() == 1`` lets Spark cut each partition down before the
        shuffle on event_id.
        """
        w = Window.partitionBy("event_id").orderBy("source_file", "line_no")
        return (
            self.accepted()
            .withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1)
            .select(*ENRICHED_COLUMNS, *more)
        )


# What events take from each dimension.
PRODUCT_COLUMNS = ("product_id", "category", "subcategory", "brand", "price")
USER_COLUMNS = ("user_id", "country", "age_band", "signup_date")


def tag_lines(
    lines: DataFrame,
    products: DataFrame,
    users: DataFrame,
    max_lag_days: int = MAX_LAG_DAYS,
    broadcast: bool | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    broadcast_users: bool | None = None,
) -> DataFrame:
    """Parse, enrich and tag every non-blank line (see module docstring).

    ``broadcast`` applies to the catalog, ``broadcast_users`` to the user
    register (``None``: decide by rows and bytes).
    """
    parsed = parse_events(lines, max_lag_days)
    prod = products.select(*PRODUCT_COLUMNS)
    usr = users.select(*USER_COLUMNS)
    joined = join_dimension(parsed, prod, "product_id", "_product_found",
                            max_broadcast_rows, broadcast)
    joined = join_dimension(joined, usr, "user_id", "_user_found",
                            max_broadcast_rows, broadcast_users)
    return joined.select(
        "*",
        F.datediff("event_date", "signup_date").cast("int").alias("dias_desde_signup"),
        rejection_reason().alias("rejection_reason"),
        F.col("value").alias("raw_line"),
    )


def checked_dimensions(products: DataFrame, users: DataFrame,
                       max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> tuple[bool, bool]:
    """Refuses null or repeated dimension keys; says which side to broadcast.

    One job counts both dimensions' keys. A repeated key would multiply
    events, so the build stops before reading any line.
    """
    stats = dimension_stats({"products": (products.select(*PRODUCT_COLUMNS), "product_id"), "users": (users.select(*USER_COLUMNS), "user_id")})
    for name, (_, bad, _) in stats.items():
        if bad:
            raise ValueError(f"{name}: {bad} key value(s) are null or repeated; keys must be unique")
    fits = [rows <= max_broadcast_rows and size <= MAX_BROADCAST_BYTES for rows, _, size in stats.values()]
    return fits[0], fits[1]


def build_silver(
    lines: DataFrame,
    products: DataFrame,
    users: DataFrame,
    max_lag_days: int = MAX_LAG_DAYS,
    check_keys: bool = True,
    broadcast: bool | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> SilverBuild:
    """Builds the silver plan over landed lines and the two dimensions.

    ``lines`` has ``source_file, line_no, dt, value``; ``products`` and
    ``users`` come from :mod:`silverline.sources.landing`. With
    ``check_keys`` the build first refuses dimensions with null or repeated
    keys, and the same job sizes both dimensions for the broadcast choice.
    ``broadcast`` forces the choice for both joins.
    """
    b_products = b_users = broadcast
    if check_keys:
        fits = checked_dimensions(products, users, max_broadcast_rows)
        if broadcast is None:
            b_products, b_users = fits
    return SilverBuild(tag_lines(lines, products, users, max_lag_days,
                                 b_products, max_broadcast_rows, b_users))
