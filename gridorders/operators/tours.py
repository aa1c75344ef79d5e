"""Route-first, cluster-second trip planning for up to a few hundred stops.

A new trip starts wherever an edge would cost more than the fixed cost of a trip. With distances
capped at that cost, every plan is a closed tour of all stops. The heuristic finds a short tour and
splits it optimally into trips: Beasley, "Route first - cluster second methods for vehicle routing"
(Omega 1983). Costs are normalised by the trip cost, so the cap is 1.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

_MIN_IMPROVEMENT = 1e-6


def _nearest_neighbour_tour(costs: np.ndarray) -> np.ndarray:
    tour, unvisited_costs = [0], costs.copy()
    for _ in range(len(costs) - 1):
        unvisited_costs[:, tour[-1]] = np.inf
        tour.append(unvisited_costs[tour[-1]].argmin())
    return np.array(tour)


def _improve_tour(tour: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Apply 2-opt reversals and Or-opt moves of up to three stops until none improves the tour."""
    attempts = 0
    while attempts < len(tour) > 3:
        # Moves are anchored at the start of the tour, so rotate it to try every position.
        tour, attempts = np.roll(tour, -1), attempts + 1
        first = tour[0]
        last = tour[-1]
        edge_costs = costs[tour[:-1], tour[1:]]
        gains = (
            costs[last, first]
            + edge_costs
            - costs[last, tour[:-1]]
            - costs[first, tour[1:]]
        )
        if gains.max() > _MIN_IMPROVEMENT:
            end = gains.argmax() + 1
            tour = np.concatenate([tour[:end][::-1], tour[end:]])
            attempts = 0
            continue
        for segment in tour[:1], tour[:2], tour[1::-1], tour[:3], tour[2::-1]:
            rest = tour[len(segment) :]
            removal_gain = (
                costs[last, first] + edge_costs[len(segment) - 1] - costs[last, rest[0]]
            )
            gains = (
                removal_gain
                + edge_costs[len(segment) :]
                - costs[segment[0], rest[:-1]]
                - costs[segment[-1], rest[1:]]
            )
            if gains.max(initial=0) > _MIN_IMPROVEMENT:
                tour = np.insert(rest, gains.argmax() + 1, segment)
                attempts = 0
                break
    return tour


def _split(
    tour: np.ndarray, costs: np.ndarray, max_stops: int
) -> tuple[float, list[np.ndarray]]:
    """Split a tour optimally, starting at its first stop, and return the total cost and trips."""
    cumulative_costs = [0.0, *np.cumsum(costs[tour[:-1], tour[1:]]).tolist()]
    min_costs, predecessors = [0.0], [0]
    for end in range(1, len(tour) + 1):
        starts = range(max(0, end - max_stops), end)
        cost, start = min(
            (min_costs[start] - cumulative_costs[start], start) for start in starts
        )
        min_costs.append(cost + cumulative_costs[end - 1] + 1)
        predecessors.append(start)
    splits = [len(tour)]
    while splits[-1]:
        splits.append(predecessors[splits[-1]])
    forced_splits = (np.flatnonzero(costs[tour[:-1], tour[1:]] >= 1) + 1).tolist()
    return min_costs[-1], [
        tour[start:end] for start, end in pairwise(sorted({*splits, *forced_splits}))
    ]


def plan_trips(
    points: np.ndarray, max_stops: int, trip_cost: float
) -> list[np.ndarray]:
    """Return trips of at most `max_stops` row indices that visit each of the `points` once.

    Heuristically minimises the total Euclidean distance plus a fixed `trip_cost` per trip.
    """
    deltas = np.clip(points[:, None] - points, -trip_cost, trip_cost) / trip_cost
    costs = np.minimum(np.hypot(deltas[..., 0], deltas[..., 1]), 1)
    tour = _improve_tour(_nearest_neighbour_tour(costs), costs)
    rotations = (np.roll(tour, shift) for shift in range(min(max_stops, len(tour))))
    return min(
        (_split(rotation, costs, max_stops) for rotation in rotations),
        key=lambda plan: plan[0],
    )[1]
