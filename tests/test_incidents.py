"""Tests for connected components and fault incidents, using breadth-first search as a reference."""

import random

from fleetgauge.operators.components import connected_components
from fleetgauge.operators.faults import group_fault_incidents
from fleetgauge.plans import fleet, inputs
from tests.support import assert_rows, day, table


def brute_force_incidents(daily_df):
    def are_adjacent(left, right):
        consecutive = left[0] == right[0] and abs((left[1] - right[1]).days) == 1
        return consecutive or (left[1:] == right[1:] and bool(left[2]))

    unvisited = {
        tuple(row)
        for row in daily_df.filter("any_bad = 1")
        .select("sensor_id", "ts_date", "location")
        .collect()
    }
    unvisited = {row for row in unvisited if row[0] is not None}
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                candidate for candidate in unvisited if are_adjacent(node, candidate)
            }
            unvisited -= neighbors
            component += neighbors
        sensors, dates, _ = zip(*component, strict=True)
        summary = (
            *min(zip(dates, sensors, strict=True)),
            max(dates),
            len(component),
            len(set(sensors)),
        )
        yield from ((sensor, date, *summary) for sensor, date, _ in component)


def test_connected_components_labels_chain_and_star_with_min_node(spark):
    chain = list(range(1, 200))
    random.Random(0).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((400, leaf) for leaf in range(300, 400)),
        (400, 300),
        (500, 500),
    ]
    expected = [(node, 1) for node in range(2, 200)] + [
        (node, 300) for node in range(301, 401)
    ]
    assert_rows(connected_components(table(spark, edges, "a int, b int")), expected)


def test_incidents_match_brute_force_when_sensors_change_location(spark):
    rng = random.Random(0)
    rows = [
        (
            sensor,
            day(day_no),
            rng.choice([None, "", *"ABCDEFG"]),
            int(rng.random() < 0.55),
        )
        for sensor in [None, "", *"abcdeA"]
        for day_no in range(60)
    ]
    daily_df = table(
        spark, rows, "sensor_id string, ts_date date, location string, any_bad int"
    )
    assert_rows(group_fault_incidents(daily_df), brute_force_incidents(daily_df))


def test_incidents_match_brute_force_on_edge_case_data(spark, awkward_dir):
    assert_rows(
        fleet.fault_incidents(spark, awkward_dir),
        brute_force_incidents(inputs.days(spark, awkward_dir)),
    )
