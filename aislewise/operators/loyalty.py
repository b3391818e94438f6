"""Member visits and purchases. A loyalty movement links a member to a ticket and its lines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import MONEY_SUM_TYPE, multiply_cost
from aislewise.functions.dates import months_before
from aislewise.operators.dimensions import (
    StoreCodes,
    get_chain_stores,
    filter_by_stores,
    store_code_in,
    with_chain_flag,
)
from aislewise.operators.joins import (
    join_null_safe,
    hint_merge_join,
    prefilter_by_ids,
    within_id_ranges,
)
from aislewise.operators.sales import baskets, get_ticket_lines
from aislewise.policy import SPEND_MOVEMENT_TYPE, EXCLUDED_SECTION_CODE
from aislewise.sources.scratch import Materializer, materialize
from aislewise.sources.warehouse import Warehouse

PURCHASE_LEVELS = {"sku": "sku", "brand": "brand_name", "subclass": "subclass_id"}

# Salt tickets with more movements than this. The number of salted tickets and the buckets per ticket are both capped.
MOVES_PER_SALT_BUCKET = 1000
MAX_SKEWED_TICKETS = 10_000
MAX_SALT_BUCKETS = 1000


def movements(
    warehouse: Warehouse, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return movements with a non-null member in any store, optionally between `first` and `last` inclusive."""
    return warehouse.dated("loyalty_moves", first, last).where("member_id IS NOT NULL")


def visits(
    warehouse: Warehouse, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return member movements in the chain's own stores."""
    return filter_by_stores(
        movements(warehouse, first, last), get_chain_stores(warehouse)
    )


def get_spending_visits(
    warehouse: Warehouse, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Return visits whose movement type contains `SPEND_MOVEMENT_TYPE` (case-insensitive)."""
    return visits(warehouse, first, last).where(
        F.col("movement_type").ilike(f"%{SPEND_MOVEMENT_TYPE}%")
    )


def filter_by_members(moves: DataFrame, members: DataFrame) -> DataFrame:
    """Filter movements to the member IDs in `members`."""
    return join_null_safe(moves, members.select("member_id").distinct(), ["member_id"])


def visit_days(moves: DataFrame, *group_cols: str) -> DataFrame:
    """Collect distinct movement dates into a sorted `days` array per member and `group_cols`.

    The array size is bounded by the number of calendar days.
    """
    return moves.groupBy("member_id", *group_cols).agg(
        F.sort_array(F.collect_set("move_day")).alias("days")
    )


def get_recent_visitors(warehouse: Warehouse, as_of: date, months: int) -> DataFrame:
    """Return the members who have visited the chain since `months` before `as_of`."""
    return (
        visits(warehouse, months_before(as_of, months)).select("member_id").distinct()
    )


def active_members(warehouse: Warehouse, as_of: date, months: int = 3) -> DataFrame:
    """Return recent visitors, flagging those who visited in the last month."""
    active_last_month = (F.max("move_day") >= months_before(as_of, 1)).alias(
        "active_last_month"
    )
    return (
        visits(warehouse, months_before(as_of, months))
        .groupBy("member_id")
        .agg(active_last_month)
    )


def prefilter_ticket_lines(warehouse: Warehouse, moves: DataFrame) -> DataFrame:
    """Filter ticket lines to the ticket ID ranges covered by `moves`.

    A movement's date can differ from its ticket's, so filtering by date is unsafe. Filtering by ticket ID is safe,
    and when IDs increase over time, a short lookback skips most of the sales history.
    """
    return warehouse.ticket_lines.where(within_id_ranges("ticket_id", moves))


def _find_skewed_tickets(moves: DataFrame) -> DataFrame:
    """Return up to `MAX_SKEWED_TICKETS` of the most skewed tickets, with their salt bucket counts in `slices`."""
    skewed_tickets = (
        moves.groupBy("ticket_id").count().where(F.col("count") > MOVES_PER_SALT_BUCKET)
    )
    num_buckets_expr = (
        f"least(ceil(count / {MOVES_PER_SALT_BUCKET}), {MAX_SALT_BUCKETS}) AS slices"
    )
    return (
        skewed_tickets.orderBy(F.desc("count"), "ticket_id")
        .limit(MAX_SKEWED_TICKETS)
        .selectExpr("ticket_id", num_buckets_expr)
    )


def purchases(moves: DataFrame, lines: DataFrame, *group_cols: str) -> DataFrame:
    """Join movements to their ticket lines.

    Returns one row per distinct row of `moves` and value of the line columns `group_cols`, with net, gross and cost
    summed over all matches. Both sides are pre-aggregated, and amounts are multiplied by the duplicate count, to avoid
    row explosion on tickets with many lines or duplicate movements. Tickets shared by many members are salted:
    their join inputs are too small for Spark to detect the skew, but their join output is large.
    """
    skewed_tickets = F.broadcast(_find_skewed_tickets(moves))
    num_buckets = F.coalesce("slices", F.lit(1))
    salted_moves = (
        moves.groupBy(*moves.columns)
        .agg(F.count("*").alias("repeats"))
        .join(skewed_tickets, "ticket_id", "left")
        .withColumn("slice", F.pmod(F.xxhash64(*moves.columns), num_buckets))
    )
    return (
        baskets(lines, *group_cols)
        .join(skewed_tickets, "ticket_id", "left")
        .withColumn("slice", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .join(hint_merge_join(salted_moves), ["ticket_id", "slice"])
        .select(
            *moves.columns,
            *group_cols,
            (F.col("net") * F.col("repeats")).alias("net"),
            (F.col("gross") * F.col("repeats")).alias("gross"),
            multiply_cost("cost", "repeats").alias("cost"),
        )
    )


def bought(
    moves: DataFrame, lines: DataFrame, articles: DataFrame, *label_cols: str
) -> DataFrame:
    """Return distinct `member_id` and article `label_cols` for purchases of `articles` linked to `moves`."""
    article_purchases = purchases(
        moves.select("ticket_id", "member_id"),
        join_null_safe(lines, articles, ["item_id"]),
        *label_cols,
    )
    return article_purchases.select("member_id", *label_cols).distinct()


def member_purchases(warehouse: Warehouse, as_of: date, months: int = 1) -> DataFrame:
    """Return each member's recently purchased SKUs, brands and subclasses, flagging those with any chain purchase."""
    moves = movements(warehouse, months_before(as_of, months))
    flagged_moves = with_chain_flag(warehouse, moves).select(
        "ticket_id", "member_id", "in_chain"
    )
    item_purchases = purchases(
        flagged_moves, prefilter_ticket_lines(warehouse, moves), "item_id"
    )
    article_labels = warehouse.articles.select(
        "item_id",
        *(
            F.col(column).cast("string").alias(level)
            for level, column in PURCHASE_LEVELS.items()
        ),
    )
    return (
        item_purchases.join(article_labels, "item_id")
        .unpivot(["member_id", "in_chain"], list(PURCHASE_LEVELS), "level", "bought")
        .where("bought IS NOT NULL")
        .groupBy("member_id", "level", "bought")
        .agg(F.bool_or("in_chain").alias("in_chain"))
    )


def dominant_store(
    warehouse: Warehouse,
    as_of: date,
    months: int = 24,
    exclude_section: int = EXCLUDED_SECTION_CODE,
    among: DataFrame | None = None,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return the chain store where each member spent the most, breaking ties by lowest store code.

    Spend is attributed using the date and store of the sale.
    If `among` is given, only its members are ranked and only their tickets are aggregated.
    """
    lines = get_ticket_lines(warehouse, months_before(as_of, months), as_of)
    is_spend = F.col("movement_type").contains(SPEND_MOVEMENT_TYPE)
    moves = (
        movements(warehouse)
        .where(is_spend & within_id_ranges("ticket_id", lines))
        .select("ticket_id", "member_id")
    )
    if among is not None:
        moves = keep(filter_by_members(moves, among))
        lines = prefilter_by_ids(lines, moves, "ticket_id")
    stores = get_chain_stores(warehouse).where("district_id IS NOT NULL")
    eligible_articles = warehouse.articles.where(
        F.col("section_code") != exclude_section
    )
    store_spend = (
        purchases(
            moves,
            filter_by_stores(lines, stores).join(
                eligible_articles, "item_id", "left_semi"
            ),
            "store_id",
        )
        .groupBy("member_id", "store_id")
        .agg(F.sum("net").cast(MONEY_SUM_TYPE).alias("net_spend"))
    )
    sort_key = F.struct(-F.col("net_spend"), "store_code", "store_id")
    top_store = F.min_by(F.struct("store_code", "store_name", "net_spend"), sort_key)
    return (
        store_spend.join(stores, "store_id")
        .groupBy("member_id")
        .agg(top_store.alias("best"))
        .select("member_id", "best.*")
    )


def filter_region_members(
    warehouse: Warehouse,
    candidates: DataFrame,
    store_codes: StoreCodes,
    as_of: date,
    months: int = 24,
    keep: Materializer = materialize,
) -> DataFrame:
    """The `member_id` of those candidates whose dominant store, among all the chain's, is one of the region's."""
    dominant_stores = dominant_store(
        warehouse, as_of, months, among=candidates, keep=keep
    )
    return dominant_stores.where(store_code_in(store_codes)).select("member_id")


def get_scored_pairs(
    warehouse: Warehouse, min_score: int, max_score: int | None = None
) -> DataFrame:
    """Filter affinity scores to the inclusive range and return the highest `score` per member and subclass."""
    scores = warehouse.affinity_scores.where(F.col("score") >= min_score)
    if max_score is not None:
        scores = scores.where(F.col("score") <= max_score)
    return scores.groupBy("member_id", "subclass_id").agg(F.max("score").alias("score"))
