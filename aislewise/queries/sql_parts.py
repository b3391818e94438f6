"""SQL expressions and CTEs shared by the queries."""


def divide_half_even(numerator: str, denominator: str | int, scale: int = 0) -> str:
    """Build a SQL division rounded half-even. Operands are scaled to integers so ties stay exact as doubles."""
    scaled_numerator = f"(({numerator})::DECIMAL(28, 7) * {10 ** (7 + scale)})::HUGEINT"
    scaled_denominator = f"(({denominator})::DECIMAL(28, 7) * {10**7})::HUGEINT"
    rounded = (
        f"round_even({scaled_numerator} / nullif({scaled_denominator}, 0), 0)::BIGINT"
    )
    return f"({rounded} / {10**scale})" if scale else rounded


def percent(numerator: str, denominator: str, scale: int = 1) -> str:
    """Build a SQL percentage rounded half-even."""
    return divide_half_even(f"100 * ({numerator})", denominator, scale)


def sum_money(expr: str) -> str:
    """Build a SQL sum of monetary amounts that defaults to 0 for empty or all-null input."""
    return f"coalesce(sum({expr}), 0)::DECIMAL(28, 2)"


def sum_quantity(expr: str) -> str:
    """Build a SQL sum of quantities that defaults to 0 for empty or all-null input."""
    return f"coalesce(sum({expr}), 0)::DECIMAL(28, 3)"


def truncated_sum(expr: str) -> str:
    """Build a SQL sum truncated toward zero."""
    return f"trunc(coalesce(sum({expr}), 0))::BIGINT"


LINE_COST = "(units::DECIMAL(20, 3) * unit_cost)"
LINE_MARGIN = f"(net_amount - {LINE_COST})"
TOTAL_MARGIN = (
    f"(coalesce(sum(net_amount), 0) - coalesce(sum({LINE_COST}), 0))::DECIMAL(28, 7)"
)

IN_CHAIN = "store_id IN (SELECT store_id FROM stores WHERE business_unit = 2)"
IN_BORDER_REGION = "(store_code IN (111, 125, 127, 152, 156, 316, 317) OR store_code BETWEEN 158 AND 162)"

SUBCLASS_NAMES_CTE = "subclass_names AS (SELECT subclass_id, min(subclass_name) AS subclass_name FROM articles GROUP BY 1)"

VISITS_CTE = f"visits AS (SELECT * FROM loyalty_moves WHERE member_id IS NOT NULL AND {IN_CHAIN})"

PURCHASES_CTE = f"""purchases AS (
    SELECT m.member_id, m.move_day, m.movement_type, coalesce(m.{IN_CHAIN}, false) AS in_chain,
           l.*, a.sku, a.brand_name, a.subclass_id, a.section_code
    FROM loyalty_moves m JOIN ticket_lines l USING (ticket_id) LEFT JOIN articles a USING (item_id)
    WHERE m.member_id IS NOT NULL
)"""


def dominant_stores_cte(start_date: str) -> str:
    """Build the `dominant` CTE, which selects each member's top store by net spend from `purchases`."""
    return f"""dominant AS (
    SELECT member_id, store_code, store_name, {sum_money("net_amount")} AS net_spend
    FROM purchases JOIN stores USING (store_id)
    WHERE sale_day BETWEEN '{start_date}' AND '2024-03-20' AND business_unit = 2 AND district_id IS NOT NULL
      AND section_code <> 42 AND movement_type LIKE '%RP%'
    GROUP BY member_id, store_id, store_code, store_name
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY net_spend DESC, store_code, store_id) = 1
)"""


CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

FILE_RECORD_CTES = f"""split_lines AS (
    SELECT *, string_split(header_text, ',') AS names,
           regexp_full_match(line_text || ',', '(?:(?:{CSV_FIELD_PATTERN}),)*') AS well_formed,
           [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '({CSV_FIELD_PATTERN}),', 1)] AS fields
    FROM audience_files WHERE file_name LIKE '%.csv'
), named_fields AS (
    SELECT folder, file_name, well_formed AND len(names) = len(fields) AS whole,
           fields[list_position(names, 'member_id')] AS member_text,
           fields[list_position(names, 'subclass_id')] AS subclass_text,
           fields[list_position(names, 'doc_type')] AS doc_type,
           fields[list_position(names, 'doc_number')] AS doc_number,
           fields[list_position(names, 'email')] AS email,
           fields[list_position(names, 'phone')] AS phone
    FROM split_lines
), file_records AS (
    SELECT *, try_cast(member_text AS BIGINT) AS member_id, try_cast(subclass_text AS BIGINT) AS subclass_id,
           coalesce(whole AND regexp_full_match(member_text, '[0-9]{{1,18}}')
                          AND regexp_full_match(subclass_text, '[0-9]{{1,18}}'), false) AS usable
    FROM named_fields
)"""
