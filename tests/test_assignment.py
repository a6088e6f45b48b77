"""Slot-matching assignment equals the sequential greedy rule (brute force), on built rows."""

import datetime as dt
import random

import pytest

from fieldstat.plans import fieldwork

AS_OF = dt.date(2026, 5, 1)


def greedy(units, people, days):
    """The sequential rule: each unit in order to the least-loaded pool member with room."""
    load = {p["user_id"]: p["load"] for p in people}
    cap = {p["user_id"]: (p["daily_capacity"] or 8) * days for p in people}
    zones = {}
    for p in people:
        zones.setdefault(p["base_zone"], []).append(p["user_id"])
    everyone = [p["user_id"] for p in people]
    out = {}
    order = sorted(units, key=lambda u: (u["priority"] is None, u["priority"] or 0,
                                         u["geo_level_1"] is None, u["geo_level_1"] or "", u["id"]))
    for u in order:
        pool = zones.get(u["geo_level_1"]) if u["geo_level_1"] is not None else None
        if not pool:
            pool = zones.get(None) or everyone
        cands = [p for p in pool if load[p] < cap[p]]
        if not cands:
            out[u["id"]] = None
            continue
        pick = min(cands, key=lambda p: (load[p], p))
        load[pick] += 1
        out[u["id"]] = pick
    return out


def run(spark, units, people, days=7, limit=10000):
    pending = spark.createDataFrame(
        [(u["id"], f"su{u['id']}", u["priority"], None) for u in units],
        "id string, sample_unit_id string, priority bigint, due_date date")
    unit_rows = spark.createDataFrame([(f"su{u['id']}", u["geo_level_1"]) for u in units],
                                      "id string, geo_level_1 string")
    eligible = spark.createDataFrame([("s", "CAPI", p["user_id"]) for p in people],
                                     "survey_id string, service string, user_id string")
    profiles = spark.createDataFrame([(p["user_id"], p["base_zone"], p["daily_capacity"]) for p in people],
                                     "user_id string, base_zone string, daily_capacity bigint")
    load = spark.createDataFrame([("s", p["user_id"], p["load"]) for p in people if p["load"]],
                                 "survey_id string, enumerator_id string, open_assignments bigint")
    result = fieldwork.auto_assignment(pending, unit_rows, eligible, profiles, load, AS_OF, days, limit)
    return {r.assignment_id: r.enumerator_id for r in result.collect()}, result


def random_case(rng, with_no_zone):
    zones = ["Dakar", "Thies", "Kaolack"]
    people = []
    for k in range(rng.randint(1, 7)):
        zone = rng.choice(zones + ([None] if with_no_zone else []))
        people.append({"user_id": f"p{k:02d}", "base_zone": zone, "daily_capacity": rng.choice([1, 2, None]),
                       "load": rng.randint(0, 10)})
    if with_no_zone and not any(p["base_zone"] is None for p in people):
        people[0]["base_zone"] = None
    units = [{"id": f"x{k:03d}", "priority": rng.choice([1, 2, 3, None]),
              "geo_level_1": rng.choice(zones + ["Louga", None])} for k in range(rng.randint(1, 60))]
    return units, people


@pytest.mark.parametrize("seed", range(12))
def test_matches_greedy_when_pools_are_disjoint(spark, seed):
    rng = random.Random(seed)
    units, people = random_case(rng, with_no_zone=True)
    days = rng.choice([1, 2, 7])
    got, _ = run(spark, units, people, days=days)
    assert got == greedy(units, people, days)


@pytest.mark.parametrize("seed", range(6))
def test_matches_greedy_when_every_unit_falls_back(spark, seed):
    rng = random.Random(100 + seed)
    units, people = random_case(rng, with_no_zone=False)
    for u in units:
        u["geo_level_1"] = "Louga"
    got, _ = run(spark, units, people, days=2)
    assert got == greedy(units, people, 2)


@pytest.mark.parametrize("seed", range(12))
def test_matches_greedy_when_some_units_fall_back(spark, seed):
    rng = random.Random(200 + seed)
    units, people = random_case(rng, with_no_zone=False)
    days = rng.choice([1, 2, 7])
    got, _ = run(spark, units, people, days=days)
    assert got == greedy(units, people, days)


def test_capacity_bound(spark):
    people = [{"user_id": "a", "base_zone": "Dakar", "daily_capacity": 8, "load": 0},
              {"user_id": "b", "base_zone": "Dakar", "daily_capacity": 1, "load": 0}]
    units = [{"id": f"x{k:02d}", "priority": 1, "geo_level_1": "Dakar"} for k in range(40)]
    got, result = run(spark, units, people, days=2)
    assert sum(v is not None for v in got.values()) == 18
    assert sum(v is None for v in got.values()) == 22
    due = {r.due_date for r in result.where("enumerator_id IS NOT NULL").collect()}
    assert due == {AS_OF + dt.timedelta(days=2)}


def test_loads_stay_balanced(spark):
    people = [{"user_id": f"p{k}", "base_zone": "Dakar", "daily_capacity": 8, "load": 0} for k in range(3)]
    units = [{"id": f"x{k:02d}", "priority": 1, "geo_level_1": "Dakar"} for k in range(10)]
    got, _ = run(spark, units, people)
    counts = [list(got.values()).count(p["user_id"]) for p in people]
    assert sum(counts) == 10 and max(counts) - min(counts) <= 1


def test_limit_keeps_first_units(spark):
    people = [{"user_id": "a", "base_zone": None, "daily_capacity": 8, "load": 0}]
    units = [{"id": f"x{k:02d}", "priority": 1 if k < 3 else 2, "geo_level_1": None} for k in range(6)]
    got, _ = run(spark, units, people, limit=3)
    assert sorted(got) == ["x00", "x01", "x02"]


def test_transfers_follow_one_another(spark):
    assignments = spark.createDataFrame(
        [("a1", "s", "ann", "in_progress"), ("a2", "s", "bob", "done"), ("a3", "s", None, "pending")],
        "id string, survey_id string, enumerator_id string, status string")
    requests = spark.createDataFrame(
        [("r2", "a1", "cid", "ill", 2), ("r1", "a1", "bob", None, 1), ("r3", "a2", "cid", "far", 1),
         ("r4", "a3", None, "?", 1), ("r5", "a3", "ann", "near", 2), ("r6", "a9", "ann", "lost", 1)],
        "id string, assignment_id string, new_enumerator_id string, reason string, requested_at int")
    rows = {r.request_id: r for r in fieldwork.transfer_assignments(assignments, requests, AS_OF).collect()}
    assert {k: (r.from_enumerator_id, r.old_status, r.new_status, r.outcome) for k, r in rows.items()} == {
        "r1": ("ann", "in_progress", "assigned", "transferred"), "r2": ("bob", "assigned", "assigned", "transferred"),
        "r3": ("bob", "done", "done", "refused"), "r4": (None, "pending", "pending", "refused"),
        "r5": (None, "pending", "assigned", "transferred"), "r6": (None, None, None, "unknown")}
    assert rows["r2"].note == "[2026-05-01] transferred from bob to cid: ill" and rows["r3"].note is None


def test_assignment_run_is_carried_out(spark):
    pending = spark.createDataFrame([("x1", None, "pending", None), ("x2", None, "pending", None)],
                                    "id string, enumerator_id string, status string, due_date date")
    result = spark.createDataFrame([("x1", "ann", AS_OF), ("x2", None, None)],
                                   "assignment_id string, enumerator_id string, due_date date")
    changed = {r.id: (r.enumerator_id, r.status, r.due_date)
               for r in fieldwork.apply_assignment(pending, result).collect()}
    assert changed == {"x1": ("ann", "assigned", AS_OF), "x2": (None, "pending", None)}
    counts = fieldwork.assignment_counts(result).first()
    assert (counts.enumerator_id, counts.units, counts.assigned, counts.unassigned) == ("ann", 1, 1, 1)
