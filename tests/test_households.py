import random

import pytest

from ledgerline.plans.households import household_components, run_household_components
from tests.conftest import data_dir
from tests.oracle import duck


def _brute_force(clients, links):
    parent = {("c", c): ("c", c) for c in clients}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, a in links:
        if c not in clients or a is None:
            continue
        parent.setdefault(("a", a), ("a", a))
        ra, rb = find(("c", c)), find(("a", a))
        if ra != rb:
            parent[ra] = rb
    comps = {}
    for c in clients:
        comps.setdefault(find(("c", c)), set()).add(c)
    accs = {}
    for c, a in links:
        if c in clients and a is not None:
            accs.setdefault(find(("c", c)), set()).add(a)
    out = {}
    for root, members in comps.items():
        for c in members:
            out[c] = (min(members), len(members), len(accs.get(root, ())))
    return out


def test_chain_of_shared_accounts(spark):
    clients = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5)], "client_id long")
    disp = spark.createDataFrame([(10, 5, 100), (11, 4, 100), (12, 4, 101), (13, 2, 101), (14, 3, 102), (15, 9, 102)],
                                 "disp_id long, client_id long, account_id long")
    got = {r.client_id: (r.household_id, r.household_clients, r.household_accounts)
           for r in household_components(clients, disp).collect()}
    assert got == {1: (1, 1, 0), 2: (2, 3, 2), 4: (2, 3, 2), 5: (2, 3, 2), 3: (3, 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_households_match_brute_force(spark, folder):
    con = duck(data_dir(folder))
    clients = {r[0] for r in con.execute("SELECT client_id FROM client").fetchall()}
    links = con.execute("SELECT client_id, account_id FROM disp").fetchall()
    want = _brute_force(clients, links)
    got = {r.client_id: (r.household_id, r.household_clients, r.household_accounts)
           for r in run_household_components(spark, data_dir(folder)).collect()}
    assert got == want


def test_long_chain_settles(spark):
    # Made-up chain of 40 clients linked pairwise through shared accounts.
    n = 40
    clients = spark.createDataFrame([(i,) for i in range(n)], "client_id long")
    links = [(2 * i, i, 1000 + i) for i in range(n - 1)] + [(2 * i + 1, i + 1, 1000 + i) for i in range(n - 1)]
    disp = spark.createDataFrame(links, "disp_id long, client_id long, account_id long")
    got = {(r.household_id, r.household_clients, r.household_accounts)
           for r in household_components(clients, disp).collect()}
    assert got == {(0, n, n - 1)}


def test_shuffled_chain_of_many_clients(spark):
    ids = random.Random(1).sample(range(1, 10_000), 300)
    links = [(a, k) for k, (a, b) in enumerate(zip(ids, ids[1:])) for a in (a, b)]
    clients = spark.createDataFrame([(i,) for i in ids], "client_id long")
    disp = spark.createDataFrame(links, "client_id long, account_id long")
    got = household_components(clients, disp).collect()
    assert {(r.household_id, r.household_clients, r.household_accounts) for r in got} == {(min(ids), 300, 299)}
