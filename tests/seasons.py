"""Test data for seven fire seasons with learnable patterns. All values, including the invalid ones, are synthetic."""

from __future__ import annotations

import math
import random

from emberline.sources.tables import ATTRIBUTES, FIELDS
from tests.awkward import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support import box, make_county, make_detection, make_raw_detection

# Two large states, and one with too few fires to train a per-state model.
COUNTIES = [
    make_county(f"{6 + n // 30:02d}{n:03d}", box(n, 0, n + 1, 1)) for n in range(61)
]
# The first county has about a third of all fires.
COUNTY_WEIGHTS = [290, *(1 + n * 7 % 19 for n in range(59)), 1]
MONTH_WEIGHTS = [1, 1, 1, 2, 4, 12, 20, 18, 8, 3, 1, 1]


def _random_detection(rng: random.Random) -> dict:
    (county_index,), (month,) = rng.choices(
        range(len(COUNTIES)), COUNTY_WEIGHTS
    ), rng.choices(range(1, 13), MONTH_WEIGHTS)
    landscape_rng = random.Random(county_index % 5)
    attributes = {
        name: landscape_rng.uniform(10, 30) + rng.gauss(0, 4) for name in ATTRIBUTES
    }
    attributes["temp_max"] += MONTH_WEIGHTS[month - 1]
    log_frp = (
        attributes["temp_max"] / 15
        + math.sin(attributes["slp_mean"] / 2)
        + rng.gauss(0, 0.3)
    )
    row = make_detection(
        x=county_index + rng.random(),
        acq_date=f"{rng.randint(2015, 2021)}-{month:02d}-{rng.randint(1, 28):02d}",
        frp=math.exp(log_frp),
        county=COUNTIES[county_index]["geoid"],
        **attributes,
    )
    if rng.random() < 0.08:
        name = rng.choice(["acq_date", "county", "frp", *ATTRIBUTES])
        row[name] = rng.choice(
            {"acq_date": EDGE_CASE_DATES, "county": ["6000", ""]}.get(
                name, EDGE_CASE_NUMBERS
            )
        )
    return row


def _to_raw_detection(row: dict) -> dict:
    return make_raw_detection(
        **{name: None if row[name] is None else str(row[name]) for name in FIELDS}
    )


def tables() -> dict[str, list[dict]]:
    rng = random.Random(11)
    detections = [_random_detection(rng) for _ in range(7000)]
    return {
        "counties": COUNTIES,
        "detections": [*detections, *detections[::30]],
        "raw_detections": [
            _to_raw_detection(_random_detection(rng)) for _ in range(500)
        ],
    }
