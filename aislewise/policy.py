"""Business constants for the retail chain."""

# Business unit of the chain's own stores.
CHAIN_BUSINESS_UNIT = 2

# Offer types included in the promotion reports.
REPORTED_OFFER_TYPES = (10, 11, 12)

# Stock status of an item that is available for sale.
ON_SALE_STATUS = 4

# Days on hand: the monthly sales divisor, and the sentinel value for stock that never runs out.
DAYS_PER_MONTH = 30
DAYS_ON_HAND_CAP = 999_999

# Lookback window for prior offer prices, in days.
PRICE_LOOKBACK_DAYS = 30

# Store codes included in the daily store count. A pair denotes an inclusive range.
DAILY_REPORT_STORES = (
    (101, 104),
    107,
    108,
    111,
    115,
    117,
    (119, 122),
    (124, 127),
    131,
    132,
    134,
    (139, 141),
    (143, 153),
    (155, 168),
    173,
    198,
    301,
    (304, 319),
    (321, 335),
)

# Store codes excluded from the monthly store count and from baselines, respectively.
MONTHLY_REPORT_EXCLUDED_STORES = (100, 198)
NO_BASELINE_STORES = (198,)

# Store codes in the border region.
BORDER_REGION_STORES = (111, 125, 127, 152, 156, (158, 162), 316, 317)

# Member spend includes movements whose type contains this substring, and excludes this section.
SPEND_MOVEMENT_TYPE = "RP"
EXCLUDED_SECTION_CODE = 42

# Name pattern of the catch-all subclasses, for which no audience is built.
UNSPECIFIED_SUBCLASS_PATTERN = "%NO%ESPECIFICADO%"

# Placeholder first names. The first entry is accepted when paired with the placeholder birth date.
PLACEHOLDER_NAMES = ("No Disponible", "No disponible", "N A")
PLACEHOLDER_BIRTH_DATE = "1919-01-01"

# Identity card document type, and the masked-number prefixes for identity cards and other documents.
IDENTITY_CARD_DOC_TYPE = "C"
IDENTITY_CARD_LABEL = "CI:"
OTHER_DOCUMENT_LABEL = "Doc."

# Threshold for a high affinity score, and the maximum score.
HIGH_SCORE = 4
TOP_SCORE = 5

# Member profiles.
ACTIVE = "ACTIVE"
LAPSED = "LAPSED"

# Campaign measurement window in days, including the launch day.
CAMPAIGN_DAYS = 7

# Months without a visit after which a member in the region is offered every subclass of a campaign.
REGIONAL_LAPSE_MONTHS = 6
