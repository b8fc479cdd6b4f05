"""Shared CTEs and SQL fragments used to build the DuckDB reference queries."""

LINE_FIELDS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
CLEAN_FIELDS = "invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, total_amount"


def round_half_even(value: str, places: int) -> str:
    """Return SQL that rounds half to even at ``places`` decimals by scaling, rounding and scaling back."""
    return f"round_even(({value})::DOUBLE * 1e{places}, 0) / 1e{places}"


def days_between(start_ts: str, end_ts: str) -> str:
    """Return SQL for the number of full 24-hour days between two timestamps."""
    return f"(date_diff('minute', {start_ts}, {end_ts}) // 1440)"


def join_sorted(items: str, separator: str = " | ") -> str:
    """Return SQL that joins an already sorted list into a string."""
    return f"array_to_string({items}, '{separator}')"


def with_cleaning_outcome(lines: str) -> str:
    """Return a subquery that adds ``invoice_ts``, ``total_amount`` and the cleaning ``outcome`` to raw lines."""
    return rf"""(
    SELECT *,
        CASE WHEN regexp_full_match(invoice_date, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}')
             THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_ts,
        (quantity * unit_price::DECIMAL(28, 4))::DECIMAL(29, 4) AS total_amount,
        CASE WHEN customer_id IS NULL THEN 'no_customer'
             WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
             WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
             WHEN invoice_ts IS NULL THEN 'bad_date'
             ELSE 'kept' END AS outcome
    FROM {lines})"""


def clean(name: str, lines: str) -> str:
    """Build CTE ``name`` with the lines that pass cleaning."""
    return f"{name} AS MATERIALIZED (SELECT * FROM {with_cleaning_outcome(lines)} WHERE outcome = 'kept')"


def customers(name: str, lines: str) -> str:
    """Build CTE ``name`` with each customer's totals, features and label."""
    latest_ts = f"(SELECT max(invoice_ts) FROM {lines})"
    return f"""{name} AS MATERIALIZED (
    SELECT *,
        1 + {days_between("last_purchase_ts", latest_ts)} AS recency,
        spend::DOUBLE AS monetary,
        morning_lines / total_lines AS morning_ratio,
        night_lines / total_lines AS night_ratio,
        (last_purchase_ts >= {latest_ts} - INTERVAL 30 DAY)::INT AS label
    FROM (
        SELECT customer_id,
            max(invoice_ts) AS last_purchase_ts,
            count(DISTINCT invoice_no) AS frequency,
            sum(total_amount) AS spend,
            count(*) FILTER (hour(invoice_ts) BETWEEN 6 AND 11) AS morning_lines,
            count(*) FILTER (hour(invoice_ts) >= 18) AS night_lines,
            count(*) AS total_lines
        FROM {lines} GROUP BY customer_id))"""


def segments_cte(name: str, rfm_table: str, scale_of: str | None = None) -> str:
    """Build CTE ``name`` with each customer's z-scores, nearest centroid and distance to it."""
    z_scores = ", ".join(
        f"({feature} - (SELECT avg({feature}) FROM {scale_of or rfm_table}))"
        f" / (SELECT coalesce(nullif(stddev_pop({feature}), 0), 1) FROM {scale_of or rfm_table}) AS {feature}_z"
        for feature in ("recency", "frequency", "monetary")
    )
    return f"""{name} AS MATERIALIZED (
    SELECT p.*, c.cluster_id, c.segment,
        sqrt((p.recency_z - c.recency_z) ** 2 + (p.frequency_z - c.frequency_z) ** 2
            + (p.monetary_z - c.monetary_z) ** 2) AS distance
    FROM (SELECT *, {z_scores} FROM {rfm_table}) p, segment_centres c
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, c.cluster_id) = 1)"""


def baskets(name: str, lines: str, item: str = "description", group: str = "0") -> str:
    """Build CTE ``name`` with distinct ``grp``, ``invoice_no`` and ``item`` rows, plus each group's ``n_baskets``."""
    return f"""{name} AS MATERIALIZED (
    SELECT *, count(DISTINCT invoice_no) OVER (PARTITION BY grp) AS n_baskets
    FROM (SELECT DISTINCT {group} AS grp, invoice_no, {item} AS item FROM {lines})
    WHERE grp IS NOT NULL AND invoice_no IS NOT NULL AND item IS NOT NULL)"""


def itemsets(
    name: str,
    items: str,
    permille: int = 10,
    min_count: int = 1,
    may_grow: str = "true",
) -> str:
    """Build CTEs ``name`` (frequent itemsets) and ``<name>_held`` (baskets containing each). Needs WITH RECURSIVE."""
    return f"""{name}_singles AS MATERIALIZED (
    SELECT * FROM {items}
    QUALIFY count(*) OVER (PARTITION BY grp, item) * 1000 >= greatest(n_baskets * {permille}, {min_count} * 1000)
), {name}_held AS (
    SELECT grp, n_baskets, invoice_no, [item] AS items FROM {name}_singles
    UNION ALL
    SELECT h.grp, h.n_baskets, h.invoice_no, list_append(h.items, s.item)
    FROM {name}_held h JOIN {name}_singles s ON s.grp = h.grp AND s.invoice_no = h.invoice_no AND s.item > h.items[-1]
    WHERE {may_grow}
    QUALIFY count(*) OVER (PARTITION BY h.grp, h.items, s.item) * 1000
        >= greatest(h.n_baskets * {permille}, {min_count} * 1000)
), {name} AS MATERIALIZED (
    SELECT grp, n_baskets, items, {join_sorted("items")} AS itemset, len(items)::INT AS n_items,
        count(*) AS freq, count(*) / n_baskets AS support
    FROM {name}_held GROUP BY grp, n_baskets, items)"""


def rules(name: str, itemsets_table: str) -> str:
    """Build CTEs ``<name>_splits`` (all candidate association rules) and ``name`` (those with confidence >= 0.1)."""
    return f"""{name}_splits AS MATERIALIZED (
    SELECT z.grp, z.n_baskets, z.items, z.given, z.offered,
        {join_sorted("z.given")} AS antecedent, {join_sorted("z.offered")} AS consequent,
        z.freq, a.freq AS antecedent_freq, c.freq AS consequent_freq,
        z.support, z.freq / a.freq AS confidence, z.freq / a.freq / c.support AS lift
    FROM (
        SELECT *,
            list_filter(items, lambda item, i: (mask >> (i - 1)) & 1 = 1) AS given,
            list_filter(items, lambda item, i: (mask >> (i - 1)) & 1 = 0) AS offered
        FROM (SELECT *, unnest(range(1, (1 << n_items) - 1)) AS mask FROM {itemsets_table})) z
    JOIN {itemsets_table} a ON a.grp = z.grp AND a.items = z.given
    JOIN {itemsets_table} c ON c.grp = z.grp AND c.items = z.offered
), {name} AS MATERIALIZED (SELECT * FROM {name}_splits WHERE freq * 10 >= antecedent_freq)"""


def offers(name: str, lines: str, key_col: str) -> str:
    """Build CTE ``name`` with the items ``rules`` recommends per ``key_col``, their max confidence and ``position``."""
    return f"""{name} AS (
    SELECT {key_col}, offered[1] AS item, max(confidence) AS confidence,
        row_number() OVER (PARTITION BY {key_col} ORDER BY max(confidence) DESC, offered[1])::INT AS position
    FROM (SELECT {key_col}, list(DISTINCT description) AS owned FROM {lines}
          WHERE {key_col} IS NOT NULL AND description IN (SELECT item FROM itemsets_singles) GROUP BY {key_col})
    JOIN rules ON len(offered) = 1 AND list_has_all(owned, given) AND NOT list_contains(owned, offered[1])
    GROUP BY {key_col}, offered[1])"""


def count_baskets_containing(items: str, itemset: str) -> str:
    """Return a subquery that counts the baskets in ``items`` containing every item in the list ``itemset``."""
    return f"""(SELECT count(*) FROM (SELECT list(item) AS owned FROM {items} GROUP BY invoice_no)
    WHERE list_has_all(owned, {itemset}))"""


CLEAN_CTE = clean("clean", "invoice_lines")
FEED_CTE = clean("feed", "(SELECT DISTINCT * FROM invoice_feed)")
ALL_LINES_CTE = f"""{CLEAN_CTE}, {FEED_CTE}, all_lines AS MATERIALIZED (
    SELECT {CLEAN_FIELDS}, false AS from_feed FROM clean UNION ALL SELECT {CLEAN_FIELDS}, true FROM feed)"""

CUSTOMERS_CTE = f"{CLEAN_CTE}, {customers('customers', 'clean')}"
SEGMENTS_CTE = f"{CUSTOMERS_CTE}, {segments_cte('segments', 'customers')}"
ITEMSETS_CTE = f"{CLEAN_CTE}, {baskets('basket_items', 'clean')}, {itemsets('itemsets', 'basket_items')}"
RULES_CTE = f"{ITEMSETS_CTE}, {rules('rules', 'itemsets')}"

CUTOFF_SUBQUERY = "(SELECT max(invoice_ts) - INTERVAL 30 DAY FROM clean)"
CUTOFF_SPLIT_CTE = f"""early AS (SELECT * FROM clean WHERE invoice_ts < {CUTOFF_SUBQUERY}),
late AS (SELECT * FROM clean WHERE invoice_ts >= {CUTOFF_SUBQUERY})"""
LABELLED_HISTORY_CTE = f"""{CUTOFF_SPLIT_CTE}, {customers("early_customers", "early")}, labelled_history AS (
    SELECT * REPLACE ((customer_id IN (SELECT customer_id FROM late))::INT AS label) FROM early_customers)"""

STRATEGY_SUBQUERY = "(SELECT arg_min(strategy, rule_no) FROM strategy_rules WHERE contains(segment, keyword))"

EXPORT_RECORDS_CTE = r"""decoded AS (
    SELECT line_id, file_name, coalesce(array_to_string(
        list_transform(regexp_extract_all(hex(raw_line), '..'), lambda byte: chr(('0x' || byte)::INT)), ''
    ), '') AS record
    FROM invoice_exports
), split_up AS (
    SELECT *, list_transform(
        list_transform(
            regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END),
        lambda field: CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN field END) AS f
    FROM decoded
    WHERE record NOT IN ('', 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country')
), records AS MATERIALIZED (
    SELECT line_id, file_name, record, len(f) <> 8 AS malformed,
        f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
        try_cast(regexp_extract(f[4], '^(-?\d+)(\.0+)?$', 1) AS INT) AS quantity,
        f[5] AS invoice_date,
        try_cast(regexp_extract(f[6], '^-?\d+(\.\d+)?$') AS DECIMAL(18, 4)) AS unit_price,
        try_cast(regexp_extract(f[7], '^(-?\d+)(\.0+)?$', 1) AS BIGINT) AS customer_id,
        f[8] AS country
    FROM split_up)"""
CLEAN_EXPORTS_CTE = f"{EXPORT_RECORDS_CTE}, {clean('clean', '(SELECT * FROM records WHERE NOT malformed)')}"
