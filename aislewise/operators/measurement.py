"""Campaign measurement: return visits and purchases by targeted members.

Results are per audience (campaign, launch date and profile), and one pass measures any number of audiences.
There are two attribution modes. With "pair", a member counts only for the subclass they were offered.
With "any", they count for every subclass of the audience, so a subclass's conversion rate can exceed 100%.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import (
    MONEY_SUM_TYPE,
    gross_margin,
    zero_if_null,
    rounded_ratio,
    safe_divide,
    total,
    truncated_percent,
)
from aislewise.operators.dimensions import (
    get_article_subclasses,
    get_chain_stores,
    filter_by_stores,
    filter_by_subclasses,
    with_chain_flag,
    with_subclass_name,
)
from aislewise.operators.joins import join_null_safe, union_by_name, within_bounds
from aislewise.operators.loyalty import (
    prefilter_ticket_lines,
    movements,
    purchases,
    get_scored_pairs,
    visit_days,
)
from aislewise.policy import CAMPAIGN_DAYS, HIGH_SCORE
from aislewise.sources.scratch import Materializer, lazily
from aislewise.sources.warehouse import Warehouse

AUDIENCE_KEYS = ["campaign", "launch_date", "profile"]
OFFER_KEYS = ["campaign", "launch_date", "subclass_id"]

Match = str | Column


def filter_campaign_log(
    audience_log: DataFrame, name: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Filter the log by exact campaign `name` and/or case-insensitive substring `pattern`."""
    if name is not None:
        audience_log = audience_log.where(F.col("campaign") == name)
    return (
        audience_log
        if pattern is None
        else audience_log.where(F.lower("campaign").contains(F.lower(F.lit(pattern))))
    )


def campaign_lookup(
    warehouse: Warehouse, name: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Return the distinct member-subclass pairs of each logged audience, with subclass names."""
    pairs = (
        filter_campaign_log(warehouse.audience_log, name, pattern)
        .select(*AUDIENCE_KEYS, "member_id", "subclass_id")
        .distinct()
    )
    return with_subclass_name(warehouse, pairs).select(*pairs.columns, "subclass_name")


def in_window(date_col: Column | str, launch_date_col: str, days: int | None) -> Column:
    """Check whether a date falls in the `days`-day window starting at launch, which is open-ended if `days` is None."""
    days_since_launch = F.datediff(date_col, launch_date_col)
    return (
        days_since_launch >= 0
        if days is None
        else days_since_launch.between(0, days - 1)
    )


def aggregate_daily_purchases(
    warehouse: Warehouse, moves: DataFrame, subclasses: DataFrame | None = None
) -> DataFrame:
    """Group purchases in all stores by member, movement date and subclass, summing net and cost for chain stores only."""
    flagged_moves = with_chain_flag(warehouse, moves).select(
        "ticket_id", "member_id", "move_day", "in_chain"
    )
    lines = prefilter_ticket_lines(warehouse, moves).join(
        get_article_subclasses(warehouse, subclasses), "item_id"
    )
    return (
        purchases(flagged_moves, lines, "subclass_id")
        .groupBy("member_id", "move_day", "subclass_id")
        .agg(
            *(
                total(F.when(F.col("in_chain"), F.col(amount_col))).alias(amount_col)
                for amount_col in ("net", "cost")
            )
        )
    )


@dataclass(frozen=True)
class Measurement:
    """Audiences and their members' activity in the `days`-day attribution window from launch, capped at `last`.

    `pairs` holds campaign, launch_date, profile, member_id and subclass_id, and may contain duplicates. Derived
    DataFrames pack the first three into an `audience` struct so that joins are null-safe on profile.
    """

    warehouse: Warehouse
    pairs: DataFrame
    days: int | None = CAMPAIGN_DAYS
    keep: Materializer = lazily
    last: date | None = None

    @cached_property
    def moves(self) -> DataFrame:
        """Movements from the earliest launch to the end of the latest attribution window."""
        moves = movements(self.warehouse, last=self.last)
        if self.days is None:
            return moves.where(
                F.col("move_day") >= self.pairs.agg(F.min("launch_date")).scalar()
            )
        return moves.where(
            within_bounds(
                "move_day",
                self.pairs,
                "launch_date",
                F.date_add("launch_date", self.days - 1),
            )
        )

    @cached_property
    def members(self) -> DataFrame:
        """One row per audience and member, with a small array of `offered` subclasses."""
        members = self.pairs.groupBy(*AUDIENCE_KEYS, "member_id").agg(
            F.collect_set("subclass_id").alias("offered")
        )
        return self.keep(
            members.select(
                F.struct(*AUDIENCE_KEYS).alias("audience"), "member_id", "offered"
            )
        )

    @cached_property
    def targeted(self) -> DataFrame:
        """Number of targeted members per audience and subclass."""
        offers = self.members.select(
            "audience", F.explode("offered").alias("subclass_id")
        )
        return offers.groupBy("audience", "subclass_id").agg(
            F.count("*").alias("targeted")
        )

    def _bought(self, *group_cols: str) -> DataFrame:
        as_offered = F.array_contains("offered", F.col("subclass_id")).alias(
            "as_offered"
        )
        purchase_totals = (
            aggregate_daily_purchases(self.warehouse, self.moves, self.pairs)
            .join(self.members, "member_id")
            .where(in_window("move_day", "audience.launch_date", self.days))
            .groupBy("audience", "member_id", "subclass_id", as_offered, *group_cols)
            .agg(F.sum("net").alias("net"), F.sum("cost").alias("cost"))
        )
        return self.keep(
            join_null_safe(purchase_totals, self.targeted, ["audience", "subclass_id"])
        )

    @cached_property
    def responses(self) -> DataFrame:
        """Chain net sales and cost per audience, member and audience subclass purchased in the attribution window.

        `as_offered` flags subclasses offered to that member. `targeted` counts the members offered the subclass.
        """
        return self._bought()

    @cached_property
    def purchase_days(self) -> DataFrame:
        """`responses` broken down by `move_day`."""
        return self._bought("move_day")

    @cached_property
    def returns(self) -> DataFrame:
        """Per-audience counts of `members` and of those who `returned` to a chain store in the attribution window."""
        visits = filter_by_stores(self.moves, get_chain_stores(self.warehouse))
        visited_in_window = F.exists(
            "days", lambda day: in_window(day, "audience.launch_date", self.days)
        )
        return self.keep(
            self.members.join(visit_days(visits), "member_id", "left")
            .groupBy("audience")
            .agg(
                F.count("*").alias("members"),
                F.count_if(visited_in_window).alias("returned"),
            )
        )


def _match_condition(match: Match) -> Column:
    """Build the response filter: all rows for "any", offered subclasses for "pair", or a custom Column predicate."""
    if isinstance(match, Column):
        return match
    if match not in ("any", "pair"):
        raise ValueError(f'match must be "any" or "pair", not {match!r}')
    return F.lit(True) if match == "any" else F.col("as_offered")


def _percent_of_members(count_col: str) -> Column:
    return truncated_percent(count_col, "members").cast("int")


def return_rate(measurement: Measurement) -> DataFrame:
    """Return each audience's size and the count and integer percentage of members who visited the chain in the window."""
    return measurement.returns.select(
        "audience.*",
        "members",
        "returned",
        _percent_of_members("returned").alias("return_pct"),
    )


def campaign_results(
    measurement: Measurement, buyers_match: Match = "any", sales_match: Match = "pair"
) -> DataFrame:
    """Summarize each audience: members, returning members, buyers in any store, and attributed chain sales and margin."""
    is_attributed = _match_condition(sales_match)
    response_totals = measurement.responses.groupBy("audience").agg(
        F.count_distinct(
            F.when(_match_condition(buyers_match), F.col("member_id"))
        ).alias("buyers"),
        *(
            F.sum(F.when(is_attributed, F.col(amount_col))).alias(amount_col)
            for amount_col in ("net", "cost")
        ),
    )
    results = measurement.returns.join(response_totals, "audience", "left").fillna(
        {"buyers": 0}
    )
    net = zero_if_null("net").cast(MONEY_SUM_TYPE)
    margin = gross_margin(zero_if_null("net"), zero_if_null("cost"))
    return results.select(
        "audience.*",
        "members",
        "returned",
        "buyers",
        _percent_of_members("returned").alias("return_pct"),
        _percent_of_members("buyers").alias("buyer_pct"),
        net.alias("net_sales"),
        margin.alias("margin"),
        rounded_ratio(net, 1000).alias("net_thousands"),
        rounded_ratio(margin, 1000).alias("margin_thousands"),
    )


def attributed_sales(measurement: Measurement, match: Match = "pair") -> DataFrame:
    """Return attributed chain sales and margin per audience, as exact amounts and in thousands."""
    results = campaign_results(measurement, sales_match=match)
    return results.select(
        *AUDIENCE_KEYS, "net_sales", "margin", "net_thousands", "margin_thousands"
    )


def conversion_by_subclass(measurement: Measurement, match: Match = "any") -> DataFrame:
    """Rank each audience's purchased subclasses by conversion rate (buyers as an integer percentage of targeted members)."""
    # Each window partition has only one row per subclass in the audience.
    rank_window = Window.partitionBy("audience").orderBy(
        F.desc("conversion_pct"), "subclass_id"
    )
    conversion_rates = (
        measurement.responses.where(_match_condition(match))
        .groupBy("audience", "subclass_id", "targeted")
        .agg(F.count("*").alias("buyers"))
        .withColumn("conversion_pct", truncated_percent("buyers", "targeted"))
        .withColumn("subclass_rank", F.row_number().over(rank_window))
    )
    return with_subclass_name(measurement.warehouse, conversion_rates).select(
        "audience.*",
        "subclass_id",
        "subclass_name",
        "targeted",
        "buyers",
        "conversion_pct",
        "subclass_rank",
    )


def conversion_summary(
    measurement: Measurement, match: Match = "any", top_n: int = 3
) -> DataFrame:
    """Return each audience's buyer percentage and the names of its `top_n` subclasses in rank order."""
    ranked_name = F.struct(
        "subclass_rank",
        F.coalesce("subclass_name", F.col("subclass_id").cast("string")).alias("name"),
    )
    top_subclasses = (
        conversion_by_subclass(measurement, match)
        .where(F.col("subclass_rank") <= top_n)
        .groupBy(*AUDIENCE_KEYS)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(ranked_name))["name"], " | "
            ).alias("best_subclasses")
        )
    )
    buyers = campaign_results(measurement, buyers_match=match).select(
        *AUDIENCE_KEYS, "members", "buyers", "buyer_pct"
    )
    return join_null_safe(buyers, top_subclasses, AUDIENCE_KEYS, "left")


def exclude_audience_members(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop rows whose member belongs to any audience of the same campaign."""
    return df.join(
        pairs.select("campaign", "member_id").distinct(),
        ["campaign", "member_id"],
        "left_anti",
    )


def count_control_members(
    scored_pairs: DataFrame, pairs: DataFrame, *group_cols: str
) -> DataFrame:
    """Count `controls` per offer and `group_cols`: members scored for the subclass but not targeted by the campaign.

    Subtracts the scored audience count from the total scored count to avoid generating a row per member and launch.
    """
    offers = pairs.select(*OFFER_KEYS).distinct()
    group_keys = ["subclass_id", *group_cols]
    audience = pairs.select("campaign", "member_id").distinct()
    targeted_counts = (
        audience.join(scored_pairs, "member_id")
        .groupBy("campaign", *group_keys)
        .agg(F.count("*").alias("messaged"))
    )
    return (
        offers.join(scored_pairs.groupBy(*group_keys).count(), "subclass_id")
        .join(targeted_counts, ["campaign", *group_keys], "left")
        .select(
            *OFFER_KEYS,
            *group_cols,
            (F.col("count") - zero_if_null("messaged")).alias("controls"),
        )
    )


def join_launch_windows(
    activity: DataFrame, launches: DataFrame, window_start: Column, days: int | None
) -> DataFrame:
    """Join `activity` to each launch for which `move_day` falls between `window_start` and the end of the window.

    All shared columns are join keys. For bounded windows the date is also a join key,
    so each row is compared only with nearby launches, regardless of the total number of launches.
    """
    join_keys = [name for name in launches.columns if name in activity.columns]
    if days is None:
        return join_null_safe(activity, launches, join_keys).where(
            F.col("move_day") >= window_start
        )
    window_dates = launches.withColumn(
        "move_day",
        F.explode(F.sequence(window_start, F.date_add("launch_date", days - 1))),
    )
    return join_null_safe(activity, window_dates, [*join_keys, "move_day"])


def campaign_lift_vs_untargeted(
    measurement: Measurement, min_score: int = HIGH_SCORE
) -> DataFrame:
    """Compute lift, the ratio of targeted to control conversion rates, per campaign, launch date and subclass.

    Control members have a subclass affinity score of at least `min_score` and are in none of the campaign's audiences.
    """
    warehouse = measurement.warehouse
    pairs = measurement.pairs
    high_affinity_pairs = filter_by_subclasses(
        get_scored_pairs(warehouse, min_score), pairs
    )
    targeted_pairs = pairs.select(*OFFER_KEYS, "member_id").distinct()
    daily_purchases = aggregate_daily_purchases(warehouse, measurement.moves, pairs)
    window_purchases = join_launch_windows(
        daily_purchases,
        pairs.select(*OFFER_KEYS).distinct(),
        F.col("launch_date"),
        measurement.days,
    )
    buyers = measurement.keep(
        window_purchases.select(targeted_pairs.columns).distinct()
    )
    untargeted_buyers = exclude_audience_members(
        buyers.join(high_affinity_pairs, ["member_id", "subclass_id"], "left_semi"),
        pairs,
    )
    metrics = {
        "targeted": (targeted_pairs, F.lit(1)),
        "targeted_buyers": (
            join_null_safe(buyers, targeted_pairs, targeted_pairs.columns),
            F.lit(1),
        ),
        "untargeted": (
            count_control_members(high_affinity_pairs, pairs),
            F.col("controls"),
        ),
        "untargeted_buyers": (untargeted_buyers, F.lit(1)),
    }
    metric_dfs = [
        df.select(*OFFER_KEYS, count_expr.alias(name))
        for name, (df, count_expr) in metrics.items()
    ]
    counts = (
        union_by_name(*metric_dfs)
        .groupBy(*OFFER_KEYS)
        .agg(*(total(name).alias(name) for name in metrics))
    )
    lift = safe_divide(
        safe_divide("targeted_buyers", "targeted"),
        safe_divide("untargeted_buyers", "untargeted"),
    )
    return counts.withColumn("lift", lift)
