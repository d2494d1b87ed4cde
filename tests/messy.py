"""Generate random raw tables of dirty data that satisfy only the minimal source constraints.

All names and values are synthetic, and the malformed text is intentional.
"""

import random
from datetime import date, datetime, time, timedelta

from showtally.sources.feed_files import HEADER_TO_COLUMN
from tests.support import money

FIRST_DAY = date(2024, 3, 3)

# Day offset from FIRST_DAY -> export times, in hours since the start of that day.
EXPORT_HOURS_BY_DAY = {
    0: [29],
    1: [12, 29],
    2: [29],
    4: [22],
    5: [9, 12, 29],
    6: [29],
    7: [29],
    8: [11, 29, 60],
    10: [9, 12, 15],
}

FEED_NAMES = ["P0"] * 5 + [
    "P1",
    "P2",
    "P3",
    "P4",
    "P5",
    "P6",
    "P7",
    "P1 ",
    "",
    "unknown",
    None,
]
CINEMAS = ["Alpha", "Beta", "Gamma", ' "Odd",\nname ', "", "𠮷店", "Ｚ店", None]
CITIES = ["栖梧同城", "澄屿同城", "Elsewhere", "", None]
CINEMA_CODES = ["001", "002", "003", "004", "R1", "R1", "R2", "R3", None]
GROUPS = {"001": "G1", "002": "G1", "003": "G2"}
FILMS = ["Moon", "Tide", "Red·Sun", "100%_x", "", None]
TITLES = [
    *["Moon（数字）"] * 12,
    *["Tide（数字3D）", "Red Sun（CINITY）"] * 4,
    *[
        "moon",
        "Moons",
        "Red·Sun",
        "\u3000T ide\t(IMAX)",
        "A(a(b)c)",
        "A（x)",
        "B(x\ny)",
        "B（x\ry）",
        "（数字）",
    ],
    *["100%_x", "𠮷陶雀", "Ｚ", 'Wait, "no"\\', "\\N", "null", None],
]
START_TIMES = [
    "00:00",
    "02:30",
    "05:59:59",
    "06:00",
    "06:59:59",
    "07:00",
    "12:00",
    "18:00",
    "18:59",
    "21:00",
    "23:00",
]
STATUSES = ["open"] * 6 + ["planned", "approved", "cancelled", "Open", None]
FEATURES = [
    "数字2D|国语",
    "国语",
    "",
    "|",
    " CINITY3D\u3000| 英语\n",
    "2D|a",
    "数字2D|国语|国语",
    "nan|国语",
    None,
]
AMOUNTS = [0, 0, "0.01", "23.00", "40.00", "57.50", "300.00", "1234.56", "-40.00", None]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_table(
        num_rows: int, primary_key: str | None = None, **choices
    ) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(num_rows)
        ]
        if primary_key is None:
            return rows + rng.choices(rows, k=num_rows // 8)
        return [
            row | {primary_key: row_id}
            for row, row_id in zip(
                rows, rng.sample(range(10**6), num_rows), strict=True
            )
        ]

    days = [FIRST_DAY + timedelta(day_offset) for day_offset in range(14)]
    location_choices = dict(
        cinema=CINEMAS,
        city=CITIES,
        film_center=["South", "South", "South", "North", None],
    )
    forecasts = generate_table(
        700,
        "forecast_id",
        **location_choices,
        film=FILMS,
        predict_bo=[money(amount) for amount in AMOUNTS],
        predict_bo_percent=[0.0, 12.5, 50.0, float("nan"), None],
        fetch_date=[days[2], days[3], days[8], days[10], days[10]],
    )
    for forecast in forecasts:
        forecast["predict_date"] = rng.choice(
            [forecast["fetch_date"] + timedelta(1)] * 6 + [days[12], None]
        )
    date_pairs = [
        (day, day + timedelta(lead))
        for day in days
        for lead in (-1, 0, 1, 1, 2, 21)
        if rng.random() < 0.85
    ]
    date_pairs += [(None, days[9]), (days[9], None)]
    return dict(
        screenings=[
            row
            for day_offset, hours in EXPORT_HOURS_BY_DAY.items()
            for hour in hours
            for row in _generate_export(generate_table, day_offset, hour)
        ],
        feed_lines=_generate_feed_lines(rng),
        price_pages=_generate_price_pages(rng, generate_table),
        venues=generate_table(
            24,
            "venue_id",
            pos_cinema=[*FEED_NAMES[4:-2], None],
            cinema_code=CINEMA_CODES,
            **location_choices,
            op_status=[1, 1, 1, 0, None],
        ),
        suspended_venues=[
            {"cinema": name} for name in ("Gamma", "Gamma", "Alpha ", None)
        ],
        competitors=generate_table(
            40,
            own_code=[*CINEMA_CODES, "G1"],
            compete_cinema_code=[*CINEMA_CODES, "R9"],
            compete_cinema_name=["a", "b", None],
            own_name=["c", None],
        ),
        venue_groups=[
            dict(group_code=group, member_code=code, member_name=code)
            for code, group in GROUPS.items()
        ],
        forecasts=forecasts,
        user_grants=generate_table(
            60,
            "grant_id",
            username=[f"u{number}" for number in range(30)] + [None],
            user_auth_role=["admin", "city", "city", "cinema", "cinema", "Admin", None],
            user_auth_area=CINEMAS + CITIES,
        ),
        title_aliases=[
            dict(variant="RedSun", film="Red·Sun"),
            dict(variant="Red·Sun", film="Sun"),
        ],
        watchlist=[
            {"film": film} for film in ("Red·Sun", "Tide", "Tide", "", "Red Sun", None)
        ],
        presale_calendar=[
            dict(fetch_date=fetch_date, presale_date=presale_date)
            for fetch_date, presale_date in date_pairs
        ],
        hall_formats=generate_table(
            16,
            "entry_id",
            pos_cinema=FEED_NAMES,
            hall=["H1", "H1", "H2", None],
            formats=[
                ["数字2D"],
                ["数字2D", "数字3D", "数字3D"],
                ["CINITY2D,CINITY3D", None],
                ["4K"],
                [],
                None,
            ],
        ),
        film_runtimes=[
            dict(film=film, minutes=minutes)
            for film, minutes in zip(FILMS, [59, 400, 0, None, -5])
        ],
    )


def _make_timestamp(day_offset: int, time_of_day: str = "00:00") -> datetime:
    return datetime.combine(
        FIRST_DAY + timedelta(day_offset), time.fromisoformat(time_of_day)
    )


def _generate_export(generate_table, day_offset: int, hour: int) -> list[dict]:
    exported_at = _make_timestamp(day_offset) + timedelta(hours=hour)
    lead_days = [-1, 0, 0, 0, 0, 0, 0, 1, 1, 1, 1, 2, 3, 13, 14, 15, 16, 21, 22]
    return generate_table(
        400,
        pos_cinema=FEED_NAMES,
        hall=["H1", "H1", "H2", None],
        film_raw=TITLES,
        session_ts=[
            _make_timestamp(day_offset + lead, start)
            for lead in lead_days
            for start in START_TIMES
        ]
        + [None] * 5,
        session_status=["cancelled"] if day_offset == 4 else STATUSES,
        people=[0, 0, 1, 3, 23, 40, 150, -1, None],
        seats=[0, 40, 100, 100, 160, None],
        bo=[money(amount) for amount in AMOUNTS],
        feed_occupancy=["10%", None],
        film_feature=FEATURES,
        fetched_at=[exported_at],
        snapshot_date=[FIRST_DAY + timedelta(day_offset)],
        landed_at=[
            exported_at + timedelta(minutes=delay) for delay in [4] * 40 + [60, 61]
        ],
    )


def _generate_price_pages(rng: random.Random, generate_table) -> list[dict]:
    times = ["00:20", "17:59:59", "18:00", "19:00", "20:00:01", "21:00", "23:30"]
    valid_showtimes = [
        str(_make_timestamp(day_offset, time_of_day))
        for day_offset in (9, 10, 11, 11, 11, 12, 24, 25)
        for time_of_day in times
    ]
    invalid_showtimes = [
        "2024-02-30 10:00:00",
        "2024-03-14 24:00:00",
        "2024-3-14 18:00:00",
        "2024-03-14 18:00:00\n",
        "",
        None,
    ]
    shows = generate_table(
        500,
        cinema_code=CINEMA_CODES,
        cinema_name=["x", None],
        movie_id=["1", "1", "2", None],
        movie_name=["Moon", "Moon", "moon ", '𠮷"\n', None],
        showtime=valid_showtimes + invalid_showtimes + ["2024-03-10 02:30:00"],
        hall_name=["H1", "H1", "H2", None],
        seats=[100, None],
        version=["2D", "2D", "3D", None],
    )
    envelope_choices = dict(
        page_no=[0, 0, 1, 2, 3, 7, -1],
        status=[1, 1, 1, 0, None],
        totalpage=[3, 4, 0, -1, None],
    )
    pages = []
    for account_id in range(4):
        for pulled_at in (
            _make_timestamp(9, "10:00"),
            _make_timestamp(10, "08:00:00.000123"),
            _make_timestamp(10, "14:00"),
        ):
            for page in generate_table(8, **envelope_choices):
                sales_rows = generate_table(
                    40,
                    price=[money(amount) for amount in AMOUNTS],
                    sold_count=[0, 5, 9, None],
                )
                data = [rng.choice(shows) | sales_row for sales_row in sales_rows] + [
                    None,
                    {},
                ]
                data = rng.choice([data] * 8 + [[], None])
                pages.append(
                    page | dict(account_id=account_id, pulled_at=pulled_at, data=data)
                )
    return pages


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    session_timestamps = [
        f"2020-08-{day:02d} {time_of_day}"
        for day in (3, 4, 5, 6, 7, 27, 28)
        for time_of_day in ("05:59:59", "06:00:00")
    ]
    column_choices = dict.fromkeys(
        HEADER_TO_COLUMN.values(), ["x", "", '""', " y "]
    ) | dict(
        pos_cinema=["P0", "P1", '"P2"', "P3", ""],
        film_raw=["Moon（数字）", "Red Sun", '"Wait, ""no"""', '","', ""] * 6
        + ['a"b', '"a"b', '"open'],
        session_ts=session_timestamps * 2 + ["", "2020-08-05", "2020-08-32 10:00:00"],
        session_status=["开启", "开启", "已计划", "已批准", "open", "取消", ""],
        people=["0", "007", "-3", '"12"', "9" * 15, ""] * 6
        + ["1.0", "+1", "１", "9" * 16],
        seats=["100", ""] * 9 + [" 1"],
        bo=["10", "10.5", "-0.25", "9" * 15 + ".99", ""] * 6 + ["1.", "1.234", "1e3"],
        fetched_at=["2020-08-06 05:20:00"] * 20 + ["soon"],
    )
    file_names = [
        f"SessionRevenue_{day}.csv"
        for day in ("20200803", "20200804", "20200805", "20200806", "20200231")
    ]
    paths = [
        f"{folder}/{name}"
        for folder in ("a", "a/reexport", "b", "b/reexport")
        for name in file_names
    ]
    paths += [
        "a/reexport/SessionRevenue_20200809.csv",
        f"a/{file_names[3]}.tmp",
        f"a/x{file_names[3]}",
    ]
    lines = []
    for file_index, path in enumerate(paths):
        header = rng.sample(list(HEADER_TO_COLUMN), len(HEADER_TO_COLUMN))
        header = {0: header[1:], 1: [*header, "备注"], 2: [*header, header[0]]}.get(
            file_index % 9, header
        )
        data_lines = [
            ",".join(
                rng.choice(column_choices[HEADER_TO_COLUMN.get(name, "hall")])
                for name in header
            )
            for _ in range(60)
        ]
        header_line = rng.choice(["", "\ufeff"]) + ",".join(
            rng.choice([name, f'"{name}"']) for name in header
        )
        file_lines = (
            [header_line]
            if file_index == 4
            else [
                header_line,
                *data_lines,
                "",
                data_lines[0][:20],
                data_lines[1] + ",",
                data_lines[2],
            ]
        )
        lines += [
            dict(file_path=path, line_no=line_no, line=line)
            for line_no, line in enumerate(file_lines, 2 if file_index == 13 else 1)
        ]
    return lines
