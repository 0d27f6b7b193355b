"""A small test dataset made up mostly of edge cases. All data, including the invalid values, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from emberline.sources.tables import ATTRIBUTES, FIELDS
from tests.support import (
    box,
    make_county,
    make_detection,
    utc_timestamp,
    make_raw_detection,
    make_revision,
    ring,
)

COUNTIES = [
    make_county(
        "06001",
        ring((-124, 34), (-124, 36), (-123, 36), (-123, 35), (-123, 34)),
        box(-123.75, 34.25, -123.25, 34.75)[::-1],
        box(-123.75, 35.25, -123.25, 35.75)[::-1],
        box(-123.625, 35.375, -123.375, 35.625),
        name="Quillmarrow",
    ),
    make_county("06003", box(-123.75, 34.25, -123.25, 34.75), name="Quillmarrow"),
    make_county("06005", box(-123, 35, -122, 36), name='O\'Hara, "Old" Peñón'),
    make_county("07001", box(-123, 34, -122, 35), name="Quillmarrow"),
    make_county(
        "07003",
        ring(
            (-122.25, 34.5), (-122.25, 35.5), (-121, 35.5), (-121.5, 35), (-121, 34.5)
        ),
    ),
    make_county(
        "08001", box(-0.5, -0.5, 0.5, 0.5), box(179, 89, 180, 90), name=" Padded "
    ),
    make_county("09001", box(10, 10, 11, 11)),
]

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0]
EDGE_CASE_NUMBER_STRINGS = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "Infinity",
    "-1",
    "1,5",
    " 2.5 ",
    "1e2",
    "1e999",
    ",3",
]
SHORT_DATES = ["", "2020-7-1", "2020-07", "2020"]
EDGE_CASE_DATES = [
    None,
    *SHORT_DATES,
    "2020-02-30",
    "07/01/2020",
    "2020-07-01 10:00",
    " 2020-07-01",
    "?",
]
EDGE_CASE_TIMES = [None, "", "912", "5", "09:12", "2460", "2400", "01200", "-100"]
DAYS = [
    start_date + timedelta(days=offset)
    for start_date in (
        date(2014, 12, 30),
        date(2016, 2, 27),
        date(2017, 12, 29),
        date(2020, 6, 29),
        date(2021, 12, 29),
    )
    for offset in (0, 1, 2, 3, 6)
]


def _random_position(rng: random.Random) -> tuple[float, float]:
    """Return a random point: often on a boundary or grid line, often clustered, sometimes at extreme coordinates."""
    return rng.choices(
        [
            (-124.25 + rng.randrange(28) / 8, 33.75 + rng.randrange(20) / 8),
            (-123 + rng.randrange(-8, 8) / 256, 35 + rng.randrange(-8, 8) / 256),
            (rng.uniform(-124.4, -120.8), rng.uniform(33.6, 36.4)),
            (rng.choice([0.0, -0.0, -1 / 256]), rng.choice([0.0, -0.0, 1 / 256])),
            rng.choice([(180.0, 90.0), (-180.0, -90.0), (179.5, 89.5)]),
        ],
        weights=[8, 8, 4, 2, 1],
    )[0]


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rows: list[dict]) -> list[dict]:
    """Duplicate every ninth row, and add skew by repeating the first row until it is about a third of the table."""
    return [*rows, *rows[::9], *[rows[0]] * (len(rows) // 2)]


def _random_detection(rng: random.Random) -> dict:
    x, y = _random_position(rng)
    return make_detection(
        x=x,
        y=y,
        acq_date=_maybe_edge_case(rng, rng.choice(DAYS).isoformat(), EDGE_CASE_DATES),
        acq_time=_maybe_edge_case(
            rng, rng.choice(["0000", "0912", "2359"]), EDGE_CASE_TIMES
        ),
        frp=_maybe_edge_case(rng, rng.randrange(1, 400) / 4, EDGE_CASE_NUMBERS),
        county=_maybe_edge_case(
            rng, rng.choice(COUNTIES[:-1])["geoid"], ["6001", "", "99999"]
        ),
        **{
            name: _maybe_edge_case(
                rng, rng.randrange(-40, 160) / 4, EDGE_CASE_NUMBERS, 0.03
            )
            for name in ATTRIBUTES
        },
    )


def _random_raw_detection(rng: random.Random) -> dict:
    (x, y), acq_date = _random_position(rng), rng.choice(DAYS)
    received_date = acq_date + timedelta(
        days=rng.choice([-1, 0, 1, 1, 1, 7, 8, 60, 61])
    )
    return make_raw_detection(
        x=_maybe_edge_case(rng, repr(x), [*EDGE_CASE_NUMBER_STRINGS, "1e300"], 0.08),
        y=_maybe_edge_case(rng, repr(y), EDGE_CASE_NUMBER_STRINGS, 0.08),
        acq_date=_maybe_edge_case(rng, acq_date.isoformat(), EDGE_CASE_DATES),
        acq_time=_maybe_edge_case(
            rng, rng.choice(["0000", "0059", "0100", "0101", "2359"]), EDGE_CASE_TIMES
        ),
        frp=_maybe_edge_case(
            rng, f"{rng.randrange(1, 400) / 4},7", EDGE_CASE_NUMBER_STRINGS
        ),
        satellite=_maybe_edge_case(rng, rng.choice(["KA", "KB"]), [None, "ka"]),
        delivery_id=received_date.toordinal(),
        received_at=utc_timestamp(
            f"{received_date} {rng.choice(['00:00:00', '23:59:59'])}"
        ),
        **{
            name: _maybe_edge_case(
                rng, str(rng.randrange(99)), EDGE_CASE_NUMBER_STRINGS, 0.03
            )
            for name in ATTRIBUTES
        },
    )


def _random_revisions(rng: random.Random, detections: list[dict]) -> list[dict]:
    revised_rows = [
        *rng.choices(detections[:80], k=120),
        *(_random_detection(rng) for _ in range(20)),
    ]
    return [
        make_revision(
            revision_id,
            _maybe_edge_case(
                rng, rng.choice(["upsert", "upsert", "retract"]), ["hold", "UPSERT"]
            ),
            rng.choice(["2022-01-01", "2022-01-02"]),
            **{
                **row,
                "frp": float(revision_id),
                "county": rng.choice([row["county"], "09001", None]),
            },
        )
        for revision_id, row in enumerate(revised_rows)
    ]


def _make_perimeters() -> list[dict]:
    shapes = [
        None,
        [],
        [[]],
        [[(-123.0, 35.0)]],
        [ring((-124, 34), (-122, 36))],
        [box(-123.5, 34.5, -122.5, 35.5)],
        [box(-123.5, 34.5, -122.5, 35.5)[::-1]],
        [box(-123.5, 34.5, -122.5, 35.5)[:-1]],
        [box(-124, 34, -122, 36), box(-123.5, 34.5, -123, 35)],
        [box(-124, 34, -122.5, 35.5), box(-123.5, 34.5, -122, 36)],
        [ring((-124, 34), (-122, 36), (-122, 34), (-124, 36))],
        [ring((-123.02, 34.98), (-123.02, 35.01), (-123.02, 35.01), (-122.99, 35.03))],
        [box(-180, -90, 180, 90)],
    ]
    date_ranges = [
        (None, None),
        (date(2016, 2, 28), date(2020, 6, 30)),
        (None, date(2016, 1, 1)),
        (DAYS[-1], DAYS[0]),
    ]
    cases = [
        {"geometry": shape, "start_date": start, "end_date": end}
        for shape in shapes
        for start, end in date_ranges
    ]
    return [
        {**case, "perimeter_id": perimeter_id}
        for perimeter_id, case in enumerate(cases)
    ]


def _random_requests(rng: random.Random) -> list[dict]:
    invalid_dates = [
        None,
        "2/27/2016",
        "02/30/2016",
        "2016-02-27",
        "02/27-2016",
        "02/27/2016\n",
    ]
    edge_case_dates = [*invalid_dates, "01/01/0001", "12/31/9999"]
    edge_case_names = [None, "quillmarrow", "Quillmarrow ", "x' OR '1'='1"]

    def random_date_input() -> object:
        return _maybe_edge_case(
            rng,
            rng.choice(DAYS).strftime(rng.choice(["%m/%d/%Y", "%m-%d-%Y"])),
            edge_case_dates,
        )

    return [
        {
            "request_id": request_id,
            "statefp": _maybe_edge_case(rng, county["statefp"], [None, "6"]),
            "county_name": _maybe_edge_case(rng, county["name"], edge_case_names),
            "start_date": random_date_input(),
            "end_date": random_date_input(),
        }
        for request_id, county in enumerate(rng.choices(COUNTIES, k=300))
    ]


def _make_detection_files() -> list[dict]:
    header = "\t".join(FIELDS)
    line = "\t".join(map(str, range(len(FIELDS))))
    contents = [
        "",
        header,
        f"\n{header}\n{line}",
        f"{header}\n{line}\n\n{line}\textra\n1\t2\n\t\n",
        f"\ufeff{header.upper()}\r\n{line}\r\n\r\n{line}",
        "\t".join(["x", "other", *reversed(FIELDS)])
        + f'\n"first"\t"\t""\t a \t"a""b"\t"\t{line}',
        "\t".join(FIELDS[1:]) + f"\n{line}",
    ]
    return [
        {"file_id": n, "file_name": f"{n}.tsv", "content": content}
        for n, content in enumerate(contents * 2)
    ]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    static_source_rows = [
        make_detection(x=-122.6, y=35.6, acq_date=f"2020-{month:02d}-15")
        for month in range(7, 0, -1)
    ]
    detections = _with_duplicates(
        [*static_source_rows, *(_random_detection(rng) for _ in range(900))]
    )
    raw_detections = [
        make_raw_detection(x="-122.6", y="35.6"),
        *(_random_raw_detection(rng) for _ in range(1500)),
    ]
    return {
        "counties": COUNTIES,
        "detections": detections,
        "raw_detections": _with_duplicates(raw_detections),
        "detection_revisions": _with_duplicates(_random_revisions(rng, detections)),
        "fire_perimeters": _make_perimeters(),
        "report_requests": _random_requests(rng),
        "detection_files": _make_detection_files(),
    }
