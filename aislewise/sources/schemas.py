"""Schemas for the warehouse tables and manually maintained CSV inputs.

Only `articles`, `stores` and `members` have a unique key. Other tables may contain duplicate rows, null measures
and labels, and foreign keys with no match in their lookup table. Timestamps are local time without a time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
CODE = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 3)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per scanned line item. Refunds are negative. Net amounts exclude tax and gross amounts include it.
TICKET_LINES_SCHEMA = build_schema(
    ticket_id=ID,
    sale_day=DATE,
    store_id=ID,
    item_id=ID,
    units=QUANTITY,
    net_amount=MONEY,
    gross_amount=MONEY,
    unit_cost=DecimalType(18, 4),
    loaded_at=TIMESTAMP,
)

# A movement links a ticket to a member. A ticket has zero or more, possibly with a different day or store.
LOYALTY_MOVES_SCHEMA = build_schema(
    ticket_id=ID,
    member_id=ID,
    move_day=DATE,
    store_id=ID,
    movement_type=TEXT,
    loaded_at=TIMESTAMP,
)

# Nightly stock snapshot per store and article, plus recounts. `competitor_price` is null unless one was observed.
STOCK_DAYS_SCHEMA = build_schema(
    stock_day=DATE,
    store_id=ID,
    item_id=ID,
    units=QUANTITY,
    shelf_price=MONEY,
    status_code=CODE,
    is_active=BOOLEAN,
    competitor_price=MONEY,
    loaded_at=TIMESTAMP,
)

# One row per event, article and store. Events overlap, and their dates and prices can differ by store.
PROMOTIONS_SCHEMA = build_schema(
    event_id=ID,
    event_name=TEXT,
    offer_type=CODE,
    offer_type_name=TEXT,
    item_id=ID,
    store_id=ID,
    start_date=DATE,
    end_date=DATE,
    offer_price=MONEY,
    forecast_units=QUANTITY,
)

# Expected unit sales per store, article and day without a promotion.
BASELINES_SCHEMA = build_schema(
    baseline_at=TIMESTAMP, store_id=ID, item_id=ID, baseline_units=QUANTITY
)

# One row per article. The hierarchy is group, department, class, subclass. Variants share a stat code.
HISTORY_ENTRY_SCHEMA = build_schema(
    month=DATE,
    tickets_per_1000=DoubleType(),
    units=QUANTITY,
    net_amount=MONEY,
    basket=TEXT,
)
ARTICLES_SCHEMA = build_schema(
    item_id=ID,
    sku=TEXT,
    stat_code=TEXT,
    item_name=TEXT,
    brand_name=TEXT,
    section_code=CODE,
    subclass_id=ID,
    subclass_name=TEXT,
    class_id=ID,
    class_name=TEXT,
    dept_name=TEXT,
    group_name=TEXT,
    monthly_history=ArrayType(HISTORY_ENTRY_SCHEMA),
)

# One row per store. `store_code` is the business-facing identifier.
STORES_SCHEMA = build_schema(
    store_id=ID, store_code=ID, store_name=TEXT, business_unit=CODE, district_id=ID
)

# One row per loyalty member. `opted_out` is the do-not-contact flag.
MEMBERS_SCHEMA = build_schema(
    member_id=ID,
    doc_type=TEXT,
    doc_number=TEXT,
    first_name=TEXT,
    birth_date=DATE,
    phone=TEXT,
    email=TEXT,
    has_chat=BOOLEAN,
    opted_out=BOOLEAN,
)

# A member's affinity for a subclass, scored from 1 to 5.
AFFINITY_SCORES_SCHEMA = build_schema(member_id=ID, subclass_id=ID, score=CODE)

# Manually maintained campaign calendar: one row per campaign and featured article.
CAMPAIGN_ITEMS_SCHEMA = build_schema(
    campaign=TEXT, start_date=DATE, end_date=DATE, sku=TEXT, stat_code=TEXT
)

# Members contacted about each subclass, with their details as of send time.
AUDIENCE_LOG_SCHEMA = build_schema(
    campaign=TEXT,
    launch_date=DATE,
    subclass_id=ID,
    profile=TEXT,
    member_id=ID,
    doc_type=TEXT,
    doc_number=TEXT,
    email=TEXT,
    phone=TEXT,
)

# Eligible members randomly held out of a logged campaign, with the offers they would have received.
AUDIENCE_HOLDOUT_SCHEMA = build_schema(
    campaign=TEXT, launch_date=DATE, subclass_id=ID, profile=TEXT, member_id=ID
)

# Raw lines from exported audience files, each paired with its file's header.
AUDIENCE_FILES_SCHEMA = build_schema(
    folder=TEXT, file_name=TEXT, line_no=ID, header_text=TEXT, line_text=TEXT
)

TABLE_SCHEMAS = {
    "ticket_lines": TICKET_LINES_SCHEMA,
    "loyalty_moves": LOYALTY_MOVES_SCHEMA,
    "stock_days": STOCK_DAYS_SCHEMA,
    "promotions": PROMOTIONS_SCHEMA,
    "baselines": BASELINES_SCHEMA,
    "articles": ARTICLES_SCHEMA,
    "stores": STORES_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "affinity_scores": AFFINITY_SCORES_SCHEMA,
    "campaign_items": CAMPAIGN_ITEMS_SCHEMA,
    "audience_log": AUDIENCE_LOG_SCHEMA,
    "audience_holdout": AUDIENCE_HOLDOUT_SCHEMA,
    "audience_files": AUDIENCE_FILES_SCHEMA,
}

# Required columns for each CSV input.
CALENDAR_FILE_SCHEMA = build_schema(campaign=TEXT, start_date=DATE, end_date=DATE)
CAMPAIGN_DEFINITION_FILE_SCHEMA = build_schema(
    campaign=TEXT, start_date=DATE, end_date=DATE, sku=TEXT
)
CAMPAIGN_SKU_FILE_SCHEMA = build_schema(campaign=TEXT, sku=TEXT)
SKU_FILE_SCHEMA = build_schema(sku=TEXT)
STAT_CODE_FILE_SCHEMA = build_schema(stat_code=TEXT)
