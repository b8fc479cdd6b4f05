"""Compare reports with brute-force Python implementations on synthetic sales with many ties, nulls and boundary values."""

import random
from collections import Counter, defaultdict, namedtuple
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    brute_force_auc,
    brute_force_itemsets,
    sort_rows,
    make_line,
    rows,
    write_data_dir,
)
from tillwise.cli import available_queries

Sale = namedtuple("Sale", "invoice code item amount time customer")

LATEST = datetime(2024, 6, 30, 12, 0)
CUTOFF = LATEST - timedelta(days=30)
ITEMS = ["", " ", "a", "A", "b", "é", "～", "😀", "c", "d", "e", "f", None]
CENTRES = [
    (0, "loyal", -0.5, 1.0, 1.0),
    (1, "usual", -0.5, -0.5, -0.5),
    (2, "lapsed", 1.0, -0.5, -0.5),
]
TWIN_CENTRE = (3, "never_nearest", *CENTRES[1][2:])
CATALOG = [("K0", "type", "maker"), ("K1", "type", None)]


def make_sales():
    """Generate sales with exactly 400 baskets, so that 1% and each swept support threshold is a whole basket count."""
    rng, sales = random.Random(7), []
    for invoice_index in range(400):
        customer = int(rng.triangular(0, 150, 0))
        days = rng.choice([0, 9, 30, 31, 45, 60, 61, 130, 160])
        hours = rng.choice([0, 0, 1, 6, 7, 18])
        time = LATEST - timedelta(days=days, hours=hours)
        item_indices = [
            rng.randrange(12),
            *(int(rng.triangular(0, 13, 0)) for _ in range(invoice_index % 4)),
        ]
        for position, item_index in enumerate(item_indices):
            code = rng.choice([f"K{item_index}"] * 6 + [f"K{item_index + 1}", None])
            delay = timedelta(days=32 if position == 3 and days > 100 else 0)
            sales.append(
                Sale(
                    f"I{invoice_index}",
                    code,
                    ITEMS[item_index],
                    rng.choice([1, 1, 2]),
                    time + delay,
                    customer,
                )
            )
        if invoice_index < 150:
            rare_codes = [
                f"R{invoice_index // 10}.{rng.randrange(5)}" for _ in range(3)
            ]
            sales += [
                Sale(f"I{invoice_index}", code, None, 1, time, customer)
                for code in rare_codes
            ]
    sales += [Sale(None, "TIE", item, 1, CUTOFF, 500) for item in ("😀", "～")]
    sales += [
        Sale(None, code, None, 60, CUTOFF - timedelta(days=30), 501)
        for code in ("T😀", "T～")
    ]
    return sales + [
        Sale(f"N{customer_id}", None, None, 1, LATEST - timedelta(days=50), customer_id)
        for customer_id in range(20)
    ]


SALES = make_sales()
EARLY = [sale for sale in SALES if sale.time < CUTOFF]
LATE = [sale for sale in SALES if sale.time >= CUTOFF]
BOUGHT_AGAIN = {sale.customer for sale in LATE}


def group_by(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[key(record) if callable(key) else getattr(record, key)].append(record)
    return {
        group_key: members
        for group_key, members in groups.items()
        if group_key is not None
    }


def filter_not_null(sales, field="item"):
    return [sale for sale in sales if getattr(sale, field) is not None]


def baskets(sales, field="item"):
    invoices = group_by(filter_not_null(sales, field), "invoice")
    return {
        invoice: {getattr(sale, field) for sale in lines}
        for invoice, lines in invoices.items()
    }


def holding(items, baskets_by_invoice):
    return sum(set(items) <= basket for basket in baskets_by_invoice.values())


def generate_rules(
    baskets_by_invoice, min_support=0.01, min_confidence=Fraction(1, 10)
):
    counts = brute_force_itemsets(baskets_by_invoice.values(), min_support)
    for items, freq in counts.items():
        for antecedent in (
            subset
            for size in range(1, len(items))
            for subset in combinations(items, size)
        ):
            if (confidence := Fraction(freq, counts[antecedent])) >= min_confidence:
                yield antecedent, tuple(
                    item for item in items if item not in antecedent
                ), freq, confidence


def features(sales):
    latest_ts = max(sale.time for sale in sales)
    return {
        customer: (
            (latest_ts - max(sale.time for sale in lines)).days + 1,
            len(group_by(lines, "invoice")),
            sum(sale.amount for sale in lines),
            sum(6 <= sale.time.hour < 12 for sale in lines) / len(lines),
            sum(18 <= sale.time.hour for sale in lines) / len(lines),
        )
        for customer, lines in group_by(sales, "customer").items()
    }


def standardise_features(sales):
    values = np.array(list(features(sales).values()))[:, :3]
    return dict(
        zip(features(sales), (values - values.mean(axis=0)) / values.std(axis=0))
    )


def clusters(sales):
    centroids = np.array([centroid[2:] for centroid in CENTRES])
    return {
        customer: int(((centroids - point) ** 2).sum(axis=1).argmin())
        for customer, point in standardise_features(sales).items()
    }


BASKETS = baskets(SALES)
FEATURES = features(SALES)
POINTS = standardise_features(SALES)
CLUSTERS = clusters(SALES)
ITEMSETS = brute_force_itemsets(BASKETS.values(), 0.01)
MEMBERS = group_by(CLUSTERS, CLUSTERS.get)
SALES_BY_CLUSTER = group_by(SALES, lambda sale: CLUSTERS[sale.customer])
format_itemset = " | ".join


def rfm_quintile_scores():
    rank_keys = {
        customer: (-recency, frequency, spend)
        for customer, (recency, frequency, spend, *_) in FEATURES.items()
    }
    for customer, values in rank_keys.items():
        scores = [
            1
            + 5
            * sum(other[i] < values[i] for other in rank_keys.values())
            // len(rank_keys)
            for i in range(3)
        ]
        yield customer, *scores, "".join(map(str, scores))


def cohort_repurchase():
    first_month = {
        customer: min(sale.time.month for sale in lines)
        for customer, lines in group_by(SALES, "customer").items()
    }
    for cohort, size in Counter(first_month.values()).items():
        for month in range(cohort, LATEST.month + 1):
            cohort_sales = [
                sale
                for sale in SALES
                if (first_month[sale.customer], sale.time.month) == (cohort, month)
            ]
            n_active = len(group_by(cohort_sales, "customer"))
            yield date(
                2024, cohort, 1
            ), month - cohort, size, n_active, n_active / size, float(
                sum(sale.amount for sale in cohort_sales)
            )


def description_conflicts():
    for code, lines in group_by(filter_not_null(SALES), "code").items():
        if len(counts := Counter(sale.item for sale in lines)) > 1:
            most_common = min(counts, key=lambda item: (-counts[item], item))
            yield code, len(counts), len(lines), most_common, counts[most_common] / len(
                lines
            )


def product_repurchase_rates():
    for code, lines in group_by(SALES, "code").items():
        repurchased = [
            len(group_by(customer_lines, "invoice")) > 1
            for customer_lines in group_by(lines, "customer").values()
        ]
        yield code, len(repurchased), sum(repurchased), sum(repurchased) / len(
            repurchased
        )


def basket_incidence():
    vocabulary = sorted(set().union(*BASKETS.values()))
    return [
        (invoice, vocabulary.index(item), item)
        for invoice, basket in BASKETS.items()
        for item in basket
    ]


def maximal_itemsets():
    for items, freq in ITEMSETS.items():
        if not any(set(items) < set(other) for other in ITEMSETS):
            yield format_itemset(items), len(items), freq, freq / len(BASKETS)


def closed_itemsets():
    for items, freq in ITEMSETS.items():
        if not any(
            set(items) < set(other) and ITEMSETS[other] == freq for other in ITEMSETS
        ):
            yield format_itemset(items), len(items), freq, freq / len(BASKETS)


def monthly_itemset_support():
    start_month = {
        invoice: min(sale.time.month for sale in lines)
        for invoice, lines in group_by(filter_not_null(SALES), "invoice").items()
    }
    for (month, invoices), items in product(
        group_by(start_month, start_month.get).items(), ITEMSETS
    ):
        freq = holding(items, {invoice: BASKETS[invoice] for invoice in invoices})
        yield format_itemset(items), date(2024, month, 1), freq, freq / len(invoices)


def productive_rules():
    for antecedent, consequent, freq, confidence in generate_rules(BASKETS):
        subsets = (
            subset
            for size in range(len(antecedent))
            for subset in combinations(antecedent, size)
        )
        max_subrule_confidence = max(
            Fraction(holding(subset + consequent, BASKETS), holding(subset, BASKETS))
            for subset in subsets
        )
        if confidence > max_subrule_confidence:
            yield format_itemset(antecedent), format_itemset(consequent), freq, float(
                confidence
            ), float(max_subrule_confidence)


def rule_threshold_sweep():
    for support_permille, confidence_percent in product(
        (5, 10, 20, 50), (10, 30, 50, 80)
    ):
        itemsets = brute_force_itemsets(BASKETS.values(), support_permille / 1000)
        n_rules = len(
            list(
                generate_rules(
                    BASKETS, support_permille / 1000, Fraction(confidence_percent, 100)
                )
            )
        )
        yield support_permille, confidence_percent, len(itemsets), max(
            map(len, itemsets)
        ), n_rules


def rule_holdout_check():
    holdout_baskets = baskets(LATE)
    for antecedent, consequent, _, confidence in generate_rules(baskets(EARLY)):
        matches = holding(antecedent, holdout_baskets)
        hits = holding(antecedent + consequent, holdout_baskets)
        yield format_itemset(antecedent), format_itemset(consequent), float(
            confidence
        ), matches, hits, (hits / matches if matches else None)


def rule_interest_measures():
    for antecedent, consequent, freq, confidence in generate_rules(BASKETS):
        p_a, p_b, p_ab = (
            count / len(BASKETS)
            for count in (ITEMSETS[antecedent], ITEMSETS[consequent], freq)
        )
        conviction = p_a * (1 - p_b) / (p_a - p_ab) if confidence < 1 else None
        yield format_itemset(antecedent), format_itemset(
            consequent
        ), p_ab - p_a * p_b, conviction, (p_ab / p_a + p_ab / p_b) / 2


def next_purchase_rules():
    antecedent_counts = Counter()
    pair_counts = Counter()
    for customer_lines in group_by(SALES, "customer").values():
        purchases = sorted(
            group_by(customer_lines, "invoice").values(),
            key=lambda lines: min((s.time, s.invoice) for s in lines),
        )
        for previous_codes, next_codes in pairwise(
            set(group_by(lines, "code")) for lines in purchases
        ):
            antecedent_counts.update(previous_codes)
            pair_counts.update(product(previous_codes, next_codes))
    return [
        (a, b, freq, freq / antecedent_counts[a])
        for (a, b), freq in pair_counts.items()
        if freq >= 3 and 10 * freq >= antecedent_counts[a]
    ]


def approx_rare_pairs():
    invoices = {
        code: set(group_by(lines, "invoice"))
        for code, lines in group_by(SALES, "code").items()
    }
    for a, b in combinations(sorted(invoices), 2):
        n_intersection = len(invoices[a] & invoices[b])
        n_union = len(invoices[a] | invoices[b])
        if (
            n_intersection >= 2
            and 100 * n_intersection >= 15 * n_union
            and 100 * n_intersection < len(baskets(SALES, "code"))
        ):
            yield a, b, n_intersection, n_intersection / n_union


def segment_radar():
    for cluster, members in MEMBERS.items():
        means = np.mean([POINTS[member] for member in members], axis=0).tolist()
        yield from (
            (cluster, CENTRES[cluster][1], *feature_mean)
            for feature_mean in zip(("recency", "frequency", "monetary"), means)
        )


def segment_repurchase_stats():
    for cluster, members in MEMBERS.items():
        means = np.mean(
            [(member in BOUGHT_AGAIN, *FEATURES[member][1:3]) for member in members],
            axis=0,
        )
        yield cluster, CENTRES[cluster][1], len(members), *means.round(2).tolist()


def segment_migration():
    previous = clusters(EARLY)
    transitions = Counter(
        (cluster, CLUSTERS[customer]) for customer, cluster in previous.items()
    )
    previous_sizes = Counter(previous.values())
    return [
        (source, target, n, n / previous_sizes[source])
        for (source, target), n in transitions.items()
    ]


def segment_top_products():
    brands = {code: brand for code, _, brand in CATALOG}
    for cluster, sales in SALES_BY_CLUSTER.items():
        sales_by_code = group_by(sales, "code")
        ranked = sorted(
            (-sum(sale.amount for sale in lines), code)
            for code, lines in sales_by_code.items()
        )
        for position, (negated_revenue, code) in enumerate(ranked[:10], start=1):
            yield cluster, position, code, brands.get(code), float(
                -negated_revenue
            ), len(group_by(sales_by_code[code], "customer"))


def segment_pair_rules():
    for cluster, sales in SALES_BY_CLUSTER.items():
        cluster_baskets = baskets(sales)
        for antecedent, consequent, freq, confidence in generate_rules(cluster_baskets):
            if len(antecedent + consequent) == 2:
                lift = (
                    confidence
                    * len(cluster_baskets)
                    / holding(consequent, cluster_baskets)
                )
                yield cluster, *antecedent, *consequent, freq, float(confidence), float(
                    lift
                )


def segment_silhouette():
    def mean_squared_distance(customer, members):
        return np.mean(
            [
                ((POINTS[customer] - POINTS[other]) ** 2).sum()
                for other in members
                if other != customer
            ]
        )

    def compute_silhouette(customer, cluster):
        if len(MEMBERS[cluster]) == 1:
            return 0
        intra_distance = mean_squared_distance(customer, MEMBERS[cluster])
        nearest_distance = min(
            mean_squared_distance(customer, members)
            for other, members in MEMBERS.items()
            if other != cluster
        )
        return (nearest_distance - intra_distance) / max(
            intra_distance, nearest_distance
        )

    for cluster, members in MEMBERS.items():
        yield cluster, len(members), float(
            np.mean([compute_silhouette(customer, cluster) for customer in members])
        )


def baseline_confusion_matrix():
    recent_customers = {
        sale.customer for sale in EARLY if sale.time >= CUTOFF - timedelta(days=30)
    }
    matrix = Counter(
        (int(customer in BOUGHT_AGAIN), int(customer in recent_customers))
        for customer in features(EARLY)
    )
    f1 = 2 * matrix[1, 1] / (2 * matrix[1, 1] + matrix[0, 1] + matrix[1, 0])
    return [(*cell, matrix[cell], f1) for cell in product((0, 1), repeat=2)]


def recency_threshold_scoreboard():
    examples = [
        (values[0], customer in BOUGHT_AGAIN)
        for customer, values in features(EARLY).items()
    ]
    results = []
    for threshold in sorted({recency for recency, _ in examples}):
        matrix = Counter((recency <= threshold, label) for recency, label in examples)
        tp, fp, fn, tn = (matrix[cell] for cell in product((True, False), repeat=2))
        results.append((threshold, tp, fp, fn, tn, 2 * tp / (2 * tp + fp + fn)))
    return [
        (*row, row == max(results, key=lambda result: result[-1])) for row in results
    ]


def label_leakage_audit():
    for setup, table in (("full", FEATURES), ("history", features(EARLY))):
        for i, name in enumerate(
            ("recency", "frequency", "monetary", "morning_ratio", "night_ratio")
        ):
            yield setup, name, float(
                brute_force_auc(
                    [values[i] for values in table.values()],
                    [c in BOUGHT_AGAIN for c in table],
                )
            )


QUERIES = available_queries()
BRUTE_FORCE = {
    name: function for name, function in list(globals().items()) if name in QUERIES
}


@pytest.fixture(scope="module")
def shop(spark, small_data, tmp_path_factory):
    lines = [
        make_line(*sale[:4], f"{sale.time:%m/%d/%Y %H:%M}", customer=sale.customer)
        for sale in SALES
    ]
    invalid_lines = [
        make_line(customer=None, date="1/1/2030 9:00"),
        make_line(quantity=-1),
        make_line(price="0"),
        make_line(date="soon"),
    ]
    tables = {
        "invoice_lines": lines + invalid_lines,
        "segment_centres": [TWIN_CENTRE, *CENTRES],
        "product_catalog": CATALOG,
    }
    return write_data_dir(spark, tmp_path_factory.mktemp("shop"), small_data, **tables)


@pytest.mark.parametrize("name", BRUTE_FORCE)
def test_report_matches_brute_force(spark, shop, name):
    expected = sort_rows(BRUTE_FORCE[name]())
    assert expected
    assert_same_rows(rows(QUERIES[name](spark, shop)), expected)
