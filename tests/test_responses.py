"""Removal against design: hand-worked curves, the usual liming and runs that differ in one setting."""

import itertools
import random

import pytest

from regolith.operators import responses

RESULTS = ("run string, site string, feedstock string, dustrad bigint, rate_t_ha_yr double, fert_rate double, "
           "cdr_t_ha double, last_time double")


def results(spark, rows):
    return spark.createDataFrame([(f"r{i}", *r) for i, r in enumerate(rows)], RESULTS)


def rates(df):
    return {(r.site, r.target): (r.n_rates, r.rate_needed) for r in df.collect()}


def test_a_curve_that_dips_is_levelled_before_it_is_read(spark):
    rows = [("s", "gbas", 10, rate, None, 15 * cdr, 15.0) for rate, cdr in ((0.0, 0.0), (10.0, 3.0), (20.0, 1.0), (40.0, 4.0))]
    rows += [("s", "gbas", 10, 30.0, None, 99.0, 9.0), ("s", "gbas", 10, None, None, 99.0, 15.0), ("s", "gbas", 10, 30.0, None, None, 15.0)]
    got = rates(responses.target_removal_rates(results(spark, rows), (0.0, 1.0, 2.0, 3.0, 4.0, 4.5)))
    # rates 10 and 20 share the level 2, which the curve first reaches at 10
    assert got == {("s", 0.0): (4, 0.0), ("s", 1.0): (4, 5.0), ("s", 2.0): (4, 10.0), ("s", 3.0): (4, 30.0), ("s", 4.0): (4, 40.0), ("s", 4.5): (4, None)}


def test_repeated_runs_weigh_more_and_a_lone_rate_reaches_only_its_own_removal(spark):
    rows = [("s", "gbas", 10, 1.0, 0.5, 15 * c, 15.0) for c in (5.0, 5.0, 5.0)] + [("s", "gbas", 10, 2.0, 0.5, 15.0, 15.0)]
    rows += [("lone", "gbas", 10, 1.0, 0.5, 30.0, 15.0)]
    got = rates(responses.target_removal_rates(results(spark, rows), (2.0, 4.0)))
    assert got == {("s", 4.0): (2, 1.0), ("s", 2.0): (2, None), ("lone", 2.0): (1, 1.0), ("lone", 4.0): (1, None)}


def test_pooled_values_fit_best_of_all_that_never_fall():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randrange(1, 7)
        values, weights = [rng.randrange(6) for _ in range(n)], [rng.randrange(1, 4) for _ in range(n)]
        fit = responses.pooled(values, weights)
        assert all(a <= b + 1e-12 for a, b in zip(fit, fit[1:]))
        # the best fit has the mean of some cut into runs of neighbours
        best = float("inf")
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            edges = [0, *cuts, n]
            level = [sum(v * w for v, w in zip(values[a:b], weights[a:b])) / sum(weights[a:b]) for a, b in zip(edges, edges[1:])]
            if all(a <= b for a, b in zip(level, level[1:])):
                each = [m for m, a, b in zip(level, edges, edges[1:]) for _ in range(a, b)]
                best = min(best, sum(w * (v - f) ** 2 for v, w, f in zip(values, weights, each)))
        assert sum(w * (v - f) ** 2 for v, w, f in zip(values, weights, fit)) == pytest.approx(best)


def test_removal_beyond_the_usual_liming(spark):
    rows = [("s", "cc", 100, 0.2, None, 0.0, 15.0), ("s", "cc", 100, 0.7, None, 4.0, 15.0), ("s", "cc", 100, 0.7, None, 6.0, 15.0),
            ("s", "cc", 10, 0.45, None, 77.0, 15.0), ("s", "gbas", 10, 2.0, None, 1.5, 15.0), ("s", "gbas", 10, 0.0, None, 9.0, 15.0),
            ("s", "gbas", 10, 2.0, 1.0, 1.5, 15.0), ("far", "cc", 100, 1.0, None, 3.0, 15.0), (None, "cc", 100, 0.45, 2.0, 8.0, 15.0)]
    got = {r.run: tuple(v if v is None else round(v, 9) for v in (r.usual_t_ha, r.net_t_ha)) for r in responses.counterfactual_removal(results(spark, rows)).collect()}
    assert got == {"r0": (2.5, -2.5), "r1": (2.5, 1.5), "r2": (2.5, 3.5), "r3": (2.5, 74.5), "r4": (2.5, -1.0),
                   "r6": (None, None), "r7": (None, None), "r8": (8.0, 0.0)}


MANIFEST = ("batch string, row_no bigint, newrun_id string, duration double, site string, cec double, dustsp string, dustrate double, "
            "imix bigint, add_secondary boolean, dust_ts_fn string")


def test_runs_meet_those_that_differ_in_one_setting(spark):
    rng = random.Random(2)
    rows = []
    for i in range(70):
        site = rng.choice(["a", "b"])
        rows.append(("b1", i, f"id{i:02d}", 15.0, site, {"a": 1.0, "b": None}[site], rng.choice(["cc", "gbas"]), rng.choice([0.0, 1.0, 5.0]),
                     rng.choice([1, None]), rng.choice([True, False, None]), None))
    twice = [("b0", 99, "id03", 15.0, "z", 9.0, "cc", 7.0, 1, True, "x")]  # a later row of a run that is already listed
    cdr = spark.createDataFrame([(f"{r[2]}_{r[6]}_field_tau15p0", float(r[1])) for r in rows[:50]], "run string, cdr_t_ha double")
    got = {(r.setting, r.newrun_id): (r.group_run, r.number, r.label, r.cdr_t_ha)
           for r in responses.one_factor_runs(spark.createDataFrame(rows + twice, MANIFEST), cdr).collect()}
    settings = {"duration": (3,), "site": (4, 5), "dustsp": (6,), "dustrate": (7,), "imix": (8,), "add_secondary": (9,), "dust_ts_fn": (10,)}
    want = {}
    for name, own in settings.items():
        groups = {}
        for r in rows:
            groups.setdefault(tuple(v for i, v in enumerate(r) if i > 2 and i not in own), []).append(r)
        for members in groups.values():
            if len({tuple(r[i] for i in own) for r in members}) > 1:
                for r in members:
                    value = r[own[0]]
                    number = float(value) if value is not None and name in ("duration", "dustrate", "imix") else None
                    label = None if value is None or name in ("duration", "dustrate", "imix") else str(value).lower() if name == "add_secondary" else value
                    want[name, r[2]] = (min(m[2] for m in members), number, label, float(r[1]) if r[1] < 50 else None)
    assert got == want and {k[0] for k in want} >= {"site", "dustsp", "dustrate", "imix", "add_secondary"}
