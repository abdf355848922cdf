import re
from collections import Counter, defaultdict

import pytest

from controlscope.operators.components import connected_components
from controlscope.plans import receivables, relations
from helpers import CHANGE_COLS, CHANGE_DEFAULTS, table
from oracle import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_duty_conflicts_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(relations.duty_conflicts_job(spark, folder), relations.DUTY_CONFLICTS_SQL, folder)


def test_components_of_long_chains_and_stars(spark):
    edges = [(f"n{i:03}", f"n{i + 1:03}") for i in range(0, 60)] + [("star", f"x{i}") for i in range(50)] + [("own", "own")]
    found = defaultdict(set)
    for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect():
        found[r.component].add(r.node)
    assert {k: len(v) for k, v in found.items()} == {"n000": 61, "star": 51}


def brute_force_rings(rows):
    norm = lambda x: (x or "").strip().lower()
    pairs, requested = defaultdict(Counter), Counter()
    for by, app in rows:
        by, app = norm(by), norm(app)
        if by not in ("", "n/a"):
            requested[by] += 1
            if app not in ("", "n/a", by):
                pairs[by][app] += 1
    main = {p: min(c, key=lambda a: (-c[a], a)) for p, c in pairs.items()}
    found = set()
    for person in main:
        ring, at = [person], main[person]
        while at in main and at not in ring:
            ring.append(at)
            at = main[at]
        if at == person:
            found.add((min(ring), len(ring), person, main[person], pairs[person][main[person]], requested[person]))
    return found


def test_rings_equal_brute_force(spark, sf01, odd):
    # Made-up approvals: rings of 2, 3 and 12 people, a long way into one of
    # them, and a chain that ends.
    ring = lambda names: list(zip(names, [*names[1:], names[0]]))
    rows = ring(["ann", "bo"]) + ring(["cy", "di", "ed"]) + ring([f"p{i:02}" for i in range(12)])
    rows += [(f"q{i:02}", f"q{i + 1:02}") for i in range(20)] + [("q20", "ann"), ("x", "y"), ("y", None), ("ann", "ann"), ("ann", "n/a"), (" ANN", "bo "), (None, "bo")]
    made_up = table(spark, CHANGE_COLS, [dict(requested_by=a, approved_by=b) for a, b in rows], {**CHANGE_DEFAULTS, "requested_by": None, "approved_by": None})
    assert {tuple(r) for r in relations.approval_rings(made_up).collect()} == brute_force_rings(rows)
    for folder in (sf01, odd):
        log = spark.read.parquet(f"{folder}/change_log.parquet")
        assert {tuple(r) for r in relations.approval_rings(log).collect()} == brute_force_rings([tuple(r) for r in log.select("requested_by", "approved_by").collect()])


def near(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force_identities(roll):
    letters = {name: "".join(c for c in name if c.isalpha()).lower() for name in roll}
    digits = {name: re.sub("[^0-9]", "", name) for name in roll}
    named = [n for n in roll if letters[n] not in ("", "unknowncustomer")]
    group = {n: n for n in named}

    def top(n):
        while group[n] != n:
            n = group[n]
        return n

    by_digits = defaultdict(list)
    for n in named:
        by_digits[digits[n]].append(n)
    for names in by_digits.values():
        for i, a in enumerate(names):
            for b in names[:i]:
                if near(letters[a], letters[b]):
                    group[max(top(a), top(b))] = min(top(a), top(b))
    sizes, exposure = Counter(map(top, named)), sum(p for _, p in roll.values())
    overdue = Counter()
    for n in named:
        overdue[top(n)] += roll[n][0]
    return {(top(n), n, roll[n][0], overdue[top(n)], overdue[top(n)] > 0 and 100 * overdue[top(n)] >= 20 * exposure) for n in named if sizes[top(n)] > 1}


def test_identities_equal_brute_force(spark, odd):
    # Made-up customers: equal letters, one letter off in a chain, short names
    # that must be equal, other account numbers, and names without letters.
    names = ["Acme Trading 1", "ACME-TRADING 1", "Acme Tradin 1", "Akme Tradin 1", "Acme Trading 2", "Bolt 1", "Bolz 1", "bolt-1", "123", "4 5 6", "Unknown Customer", "unknown customer", "Übermorgen AG 7", "übermorgan ag 7"]
    rows = [dict(customer=n, invoice_number=f"I{i}", due_date="2026-01-01", amount=f"{10 * i + 10}.00", status="Open") for i, n in enumerate(names)]
    from helpers import AR_COLS
    for df in (table(spark, AR_COLS, rows), spark.read.parquet(f"{odd}/ar_invoices.parquet")):
        roll = receivables.kept_rollup(receivables.prepared(df))
        want = brute_force_identities({r.customer: (r.overdue_balance, r.positive_balance) for r in roll.collect()})
        assert want and {tuple(r) for r in relations.customer_identities(roll).collect()} == want
