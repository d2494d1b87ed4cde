"""Optimize a day's timetable by reassigning each cinema's films across its own halls and start times.

Halls and start times are fixed, every film keeps its number of screenings, and a film can move only to a slot
with the same format. Within these constraints, the plan maximizes expected revenue net of refunds for tickets
already sold for slots whose film changes.

A watchlisted film is never scheduled outside allowed hours. If no other film can take such a slot, a screening
is cancelled. In a double-booked slot, all but one of the films are cancelled. The chain's top films are
cancelled only as a last resort. These are the only cases in which a film loses screenings.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.functions.ratios import safe_divide
from showtally.functions.titles import extract_title_format
from showtally.models.segments import daypart
from showtally.operators.coverage import TOP_FILMS
from showtally.operators.screenings import SLOT_KEY, with_film
from showtally.operators.tuning import get_shuffle_partitions, prepare_for_skew_join
from showtally.operators.venues import enrich_venue
from showtally.operators.watchlist import ALLOWED_HOURS, flag_watchlisted
from showtally.scratch import materialize

# Minimum revenue gain, net of refunds, required to justify changing a slot.
CHANGE_COST = 20.0

# Weight of the prior, in seats, when smoothing a cinema's revenue per seat towards the chain average.
_PRIOR_SEATS = 1000

# Batch whole pools into roughly this many slots per pandas UDF call to amortize per-call overhead.
_SLOTS_PER_CALL = 500
_POOL_KEY = ["pos_cinema", "pool"]


def estimate_slot_values(
    screenings: DataFrame,
    history: DataFrame,
    forecasts: DataFrame,
    venues: DataFrame,
    aliases: DataFrame,
    watchlist: DataFrame,
) -> DataFrame:
    """Build the input to ``plan_timetable``, with one row per slot of the day and film scheduled in it.

    Expected revenue is the film's ``appeal`` times the slot's ``potential``. Potential is the hall's seats times
    the cinema's revenue per seat for that daypart in ``history``. Appeal is calibrated so that the film's current
    slots earn its predicted revenue in ``forecasts``; without a forecast, it falls back to the film's appeal at
    other cinemas, then to 1. ``sold`` is summed over all rows for the same film and slot.
    """
    scheduled = with_film(screenings.where(all_not_null(*SLOT_KEY)), aliases)
    sold = F.greatest(F.col("bo").cast("double"), F.lit(0.0)).alias("sold")
    seats = F.greatest("seats", F.lit(0)).alias("seats")
    best_selling_row = F.max(
        F.struct(sold, extract_title_format("film_raw").alias("format"), seats)
    )
    slot_attributes = [
        best_selling_row[name].alias(name) for name in ("format", "seats")
    ]
    slots = scheduled.groupBy(*SLOT_KEY, "film").agg(
        F.sum(sold).alias("sold"), *slot_attributes
    )
    slots = materialize(
        enrich_venue(_with_slot_potential(slots, history), venues, ["cinema"]), "slots"
    )

    film_potential = slots.groupBy("cinema", "film").agg(
        F.sum("potential").alias("potential")
    )
    valid_forecasts = film_potential.join(forecasts, ["cinema", "film"]).where(
        (F.col("predict_bo") >= 0) & (F.col("potential") > 0)
    )
    cinema_appeal = valid_forecasts.select(
        "cinema", "film", safe_divide("predict_bo", "potential").alias("appeal_here")
    )
    chain_appeal = valid_forecasts.groupBy("film").agg(
        safe_divide(F.sum("predict_bo"), F.sum("potential")).alias("appeal_anywhere")
    )
    top_films = (
        slots.where(all_not_null("film"))
        .groupBy("film")
        .count()
        .orderBy(F.desc("count"), "film")
        .limit(TOP_FILMS)
    )
    return (
        flag_watchlisted(slots, watchlist)
        .join(prepare_for_skew_join(cinema_appeal), ["cinema", "film"], "left")
        .join(prepare_for_skew_join(chain_appeal), "film", "left")
        .join(top_films, "film", "left")
        .select(
            *SLOT_KEY,
            "format",
            "film",
            "sold",
            "potential",
            F.coalesce("appeal_here", "appeal_anywhere", F.lit(1.0)).alias("appeal"),
            "watchlisted",
            all_not_null("count").alias("top_film"),
            ALLOWED_HOURS.allow().alias("in_hours"),
        )
    )


def _with_slot_potential(slots: DataFrame, history: DataFrame) -> DataFrame:
    join_keys = ["pos_cinema", "daypart"]
    cinema_totals = (
        history.where((F.col("seats") > 0) & (F.col("bo") >= 0))
        .withColumn("daypart", daypart("session_ts"))
        .groupBy(*join_keys)
        .agg(
            F.sum("bo").cast("double").alias("earned"), F.sum("seats").alias("offered")
        )
    )
    cinema_totals = materialize(cinema_totals, "rates")
    # Safe to broadcast: there is only one chain rate for each of the four dayparts.
    chain_rates = F.broadcast(
        cinema_totals.groupBy("daypart").agg(
            safe_divide(F.sum("earned"), F.sum("offered")).alias("chain_rate")
        )
    )
    smoothed_rate = (F.col("earned") + _PRIOR_SEATS * F.col("chain_rate")) / (
        F.col("offered") + _PRIOR_SEATS
    )
    return (
        slots.withColumn("daypart", daypart("session_ts"))
        .join(cinema_totals, join_keys, "left")
        .join(chain_rates, "daypart", "left")
        .fillna({"earned": 0.0, "offered": 0, "chain_rate": 1.0})
        .select(*slots.columns, (F.col("seats") * smoothed_rate).alias("potential"))
    )


def plan_timetable(slots: DataFrame, change_cost: float = CHANGE_COST) -> DataFrame:
    """Return each row of ``slots`` with its ``planned_film``, ``action`` (keep, change or cancel) and revenue impact.

    The ``reason`` for a cancellation is ``off_hours`` or ``double_booked``.
    """
    # Films are swapped only within a pool. Those of unknown format keep their hall; untitled screenings keep their slot.
    pool = F.when(
        all_not_null("film"), F.coalesce("format", F.concat(F.lit("hall "), "hall"))
    ).otherwise("untitled")
    is_banned = F.col("watchlisted") & ~F.col("in_hours")
    priority_window = Window.partitionBy(*SLOT_KEY).orderBy(
        is_banned, F.desc("top_film"), F.desc("sold"), F.asc_nulls_last("film")
    )
    pooled = materialize(
        slots.withColumns(
            {"pool": pool, "displaced": F.row_number().over(priority_window) > 1}
        ),
        "pools",
    )

    num_batches = pooled.count() // _SLOTS_PER_CALL + get_shuffle_partitions(slots)
    batched = pooled.where(~F.col("displaced")).withColumn(
        "bundle", F.pmod(F.xxhash64(*_POOL_KEY), F.lit(num_batches))
    )
    reassigned = _reassign_films(
        batched.repartition(get_shuffle_partitions(slots), "bundle"), change_cost
    )

    is_off_hours = F.col("planned_watchlisted") & ~F.col("in_hours")
    reason = F.when(F.col("displaced"), "double_booked").when(is_off_hours, "off_hours")
    is_cancelled = reason.isNotNull()
    is_unchanged = ~is_cancelled & F.col("planned_film").eqNullSafe(F.col("film"))
    return reassigned.unionByName(
        pooled.where("displaced"), allowMissingColumns=True
    ).select(
        *SLOT_KEY,
        "format",
        "film",
        F.when(~is_cancelled, F.col("planned_film")).alias("planned_film"),
        F.when(is_cancelled, "cancel")
        .when(is_unchanged, "keep")
        .otherwise("change")
        .alias("action"),
        reason.alias("reason"),
        F.when(F.col("displaced"), 0.0)
        .otherwise(F.col("appeal") * F.col("potential"))
        .alias("current_bo"),
        F.when(is_cancelled, 0.0)
        .otherwise(F.col("planned_appeal") * F.col("potential"))
        .alias("planned_bo"),
        F.when(is_unchanged, 0.0).otherwise(F.col("sold")).alias("refund_bo"),
    )


def _reassign_films(batched: DataFrame, change_cost: float) -> DataFrame:
    """Add ``planned_`` columns describing the film that each slot gets in its pool's optimal assignment.

    A pool may have thousands of slots but only a few films, so it is solved as a transportation problem.
    """
    planned_columns = {
        f"planned_{name}": name for name in ("film", "appeal", "watchlisted")
    }

    # These three functions are self-contained so that they are pickled by value and executors do not need this package.
    def solve_transportation(cost: np.ndarray, supply: np.ndarray) -> np.ndarray:
        """Assign a film (column) to each slot (row) at minimum total cost, giving each film its ``supply`` of slots.

        Uses successive shortest paths: slots are added one at a time, each along the cheapest augmenting path of films.
        """
        films = np.arange(len(supply))
        assignment = np.full(len(cost), -1)
        capacity = supply.copy()
        dual_price = np.zeros(len(films))
        # Minimum cost of transferring a slot from one film to another, and the slot that achieves it.
        edge_cost = np.full((len(films), len(films)), np.inf)
        edge_slot = np.zeros((len(films), len(films)), int)
        for slot, slot_cost in enumerate(cost):
            distance = slot_cost + dual_price
            predecessor = np.full(len(films), -1)
            visited = np.zeros(len(films), bool)
            while not capacity[film := np.where(visited, np.inf, distance).argmin()]:
                visited[film] = True
                new_distance = (
                    distance[film] - dual_price[film] + edge_cost[film] + dual_price
                )
                is_shorter = ~visited & (new_distance < distance)
                distance[is_shorter], predecessor[is_shorter] = (
                    new_distance[is_shorter],
                    film,
                )
            dual_price[visited] += distance[film] - distance[visited]
            capacity[film] -= 1
            while film >= 0:
                prev_film = predecessor[film]
                assignment[slot if prev_film < 0 else edge_slot[prev_film, film]] = film
                assigned_slots = np.flatnonzero(assignment == film)
                cost_deltas = cost[assigned_slots] - cost[assigned_slots, film, None]
                edge_cost[film], edge_slot[film], film = (
                    cost_deltas.min(axis=0),
                    assigned_slots[cost_deltas.argmin(axis=0)],
                    prev_film,
                )
        return assignment

    def build_cost_matrix(
        pool: dict[str, np.ndarray], film_rows: np.ndarray
    ) -> np.ndarray:
        """Return the slot-by-film cost matrix. ``film_rows`` holds the index of one representative slot per film."""
        is_banned = pool["watchlisted"][film_rows] & ~pool["in_hours"][:, None]
        is_changed = is_banned | (pool["film"][film_rows] != pool["film"][:, None])
        gain = np.outer(pool["potential"], pool["appeal"][film_rows]) * ~is_banned
        gain -= is_changed * (pool["sold"][:, None] + change_cost)
        # The cancellation penalty exceeds any possible revenue gain and is doubled for top films.
        cancellation_penalty = len(gain) * (np.ptp(gain) + 1)
        return (
            is_banned * cancellation_penalty * (1 + pool["top_film"][film_rows]) - gain
        )

    def reassign_batch(batch: pd.DataFrame) -> pd.DataFrame:
        # Process the highest-potential slots first so that later slots rarely trigger reassignments.
        batch = batch.sort_values(
            ["potential", *SLOT_KEY], ascending=False, ignore_index=True
        )
        columns = {name: batch[name].to_numpy() for name in batch}
        source_rows = np.arange(len(batch))
        for pool_rows in batch.groupby(_POOL_KEY).indices.values():
            pool = {name: values[pool_rows] for name, values in columns.items()}
            _, film_rows, supply = np.unique(
                pd.factorize(pool["film"])[0], return_index=True, return_counts=True
            )
            source_rows[pool_rows] = pool_rows[
                film_rows[
                    solve_transportation(build_cost_matrix(pool, film_rows), supply)
                ]
            ]
        return batch.assign(
            **{new: columns[old][source_rows] for new, old in planned_columns.items()}
        )

    output_template = batched.withColumns(
        {new: F.col(old) for new, old in planned_columns.items()}
    )
    return batched.groupBy("bundle").applyInPandas(
        reassign_batch, output_template.schema
    )
