"""Generate small input tables with a high rate of edge cases and invalid values.

Values are drawn from small ranges so that ties, key collisions and duplicates are common. All data
is synthetic, and the malformed dates, timestamps and JSON strings are intentional.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.rows import (
    make_article,
    make_event,
    to_epoch_micros,
    make_impression,
    make_embedding,
    write_tables,
)

_PLACEHOLDERS = [None, "", "(not set)", "<Other>", "(data deleted)"]
_SHOPPERS = ["kiosk"] * 12 + [
    "ann",
    "Ann",
    "ann ",
    "",
    "é",
    "😀",
    "～",
    *map(str, range(25)),
]
_SOURCES = ["findly", "(direct)", "(Direct)", "Facebook", "t.co", *_PLACEHOLDERS]
_MEDIUMS = [
    "organic",
    "CPC",
    "(none)",
    "email",
    "paid-social",
    "banner",
    "referral",
    "affiliate",
]
_CAMPAIGNS = ["sale", "Sale", 'a,"b"', "x" * 90, *_PLACEHOLDERS]
_EVENT_NAMES = [
    "page_view",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "purchase",
    "Purchase",
]
_PRODUCTS = ["Lamp", "lamp", "Mug", "Rug", "Vase", "Émail", "Tray", *_PLACEHOLDERS[:3]]
_CATEGORIES = ["Home", "home", "Bags", "Garden", "Toys", *_PLACEHOLDERS[::2]]
_DAY_OFFSETS = [-2, 0, 1, 8, 15, 30, 60, 61, 62, 76, 78, 91, 92]
_INVALID_DATES = ["20201131", "2020-11-05", "2020111", "202011051", "20201105 ", ""]

_ARTICLES = [f"N{number}" for number in range(30)]
_READERS = ["U1"] * 8 + ["", "u2", "U2 ", *[f"U{number}" for number in range(2, 24)]]
_EDGE_CASE_TIMESTAMPS = [
    " 11/9/2019 12:00:00 am ",
    "11/09/2019 12:30:59 Pm",
    "11/10/2019 01:05:00 PM",
    "11/31/2019 1:05:00 PM",
    "2/29/2019 1:05:00 PM",
    "11/9/2019 0:05:00 AM",
    "11/9/2019 13:05:00 PM",
    "11/9/2019 1:05:60 PM",
    "11/9/2019  1:05:00 PM",
    "11/9/2019 1:5:00 PM",
    "11/9/19 1:05:00 PM",
    "011/9/2019 1:05:00 PM",
    "11/9/2019 1:05:00 PM\n",
    "",
]
_ENTITIES = [
    '[{"Label": "Ada"}, {"Label": "Bo"}, {"Label": "Ada"}]',
    '[{"Label": "ada", "Confidence": 0.5}, {"Type": "P"}, {"Label": ""}, {"Label": null}]',
    ' [{"Label": "Caf\\u00e9 \\"X\\"", "Offsets": [1, 2]}, {"label": "lower"}] ',
    '[{"Label": 7}, {"Label": ["Bo"]}, {"Label": "Cy"}]',
    '[{"Label": "Mixed"}, 3]',
    '{"Label": "Lone"}',
    '[{"Label": "Whole"}, {"Label": "Cut',
    '[{"Label": "Tail"}] more',
    "[{'Label': 'Quoted'}]",
    "[]",
    "",
]


def generate_shop_rows(random: Random, count: int = 700) -> list[dict]:
    """Generate events with duplicates and same-timestamp bursts; about a third share one user."""
    choice = random.choice

    def generate_item() -> dict | None:
        item = {
            "item_name": choice(_PRODUCTS),
            "item_category": choice(_CATEGORIES),
            "price_in_usd": choice([2.5, 10.0, None]),
            "quantity": choice([1, 3, None]),
            "item_revenue_in_usd": choice([7.25, None]),
        }
        return item if random.random() > 0.03 else None

    def generate_event(user: str, timestamp: str, event_name: str) -> dict:
        utm_params = (
            choice(_SOURCES),
            choice(_MEDIUMS + _PLACEHOLDERS),
            choice(_CAMPAIGNS),
        )
        transaction_id = choice(
            [f"{choice('tT')}{random.randrange(60)}"] * 2 + [choice(_PLACEHOLDERS)]
        )
        amounts = {
            "purchase_revenue_in_usd": choice([0.0, 10.0, 11.0, 9.0, 42.75, None])
        }
        event = make_event(
            user,
            timestamp,
            event_name,
            session=choice([None, 1, 2, int(timestamp[8:10]), int(timestamp[8:10])]),
            tag=utm_params[: choice([0, 1, 3, 3])],
            won_by=(choice(_SOURCES), choice(_MEDIUMS + _PLACEHOLDERS)),
            user_id=choice(
                [None] * 30 + _PLACEHOLDERS + [str(random.randrange(16))] * 2
            ),
            device=choice([None, {"category": choice(["mobile", *_PLACEHOLDERS])}]),
            geo=choice([None, {"country": choice(["Peru", *_PLACEHOLDERS])}]),
            ecommerce=choice(
                [None] + [{"transaction_id": transaction_id, **amounts}] * 9
            ),
            items=choice(
                [None] + [[generate_item() for _ in range(random.randrange(7))]] * 9
            ),
            received_timestamp=to_epoch_micros(timestamp)
            + choice([0, 0, 3600, 3601, 90 * 86400]) * 10**6,
        )
        event["event_params"] += choice(
            [[], [], [None], [{"key": "source", "value": None}]]
        )
        random.shuffle(event["event_params"])
        null_overrides = [{"event_params": None}, {"traffic_source": None}]
        return event | choice(
            [{}] * 30 + null_overrides + [{"event_date": choice(_INVALID_DATES)}]
        )

    def generate_timestamp() -> str:
        offset = timedelta(
            days=choice(_DAY_OFFSETS), minutes=choice([0, 1, 29, 30, 31, 60])
        )
        return (datetime(2020, 11, 1, 10) + offset).isoformat()

    def choose_event_name(user: str) -> str:
        return choice(
            _EVENT_NAMES[:4]
            if user.endswith(("3", "7", "9"))
            else [*_EVENT_NAMES, "purchase"]
        )

    users = [choice(_SHOPPERS) for _ in range(count)]
    rows = [
        generate_event(user, generate_timestamp(), choose_event_name(user))
        for user in users
    ]
    burst = [
        generate_event("kiosk", "2020-12-01T10:00:00", "purchase") for _ in range(14)
    ]
    for i, event in enumerate(burst[2:]):
        event["ecommerce"] = {
            "transaction_id": "burst",
            "purchase_revenue_in_usd": 1.0 + i,
        }
    long_id_event = make_event(
        "0", generate_timestamp(), "purchase", ecommerce={"transaction_id": "x" * 256}
    )
    rows += [
        *burst,
        long_id_event | {"event_date": "20201201"},
        *random.sample(rows, count // 10),
    ]
    random.shuffle(rows)
    return rows


def generate_behavior_rows(random: Random, count: int = 160) -> list[dict]:
    """Generate impressions with duplicate ids, extra whitespace and invalid labels and times."""
    choice = random.choice

    def generate_article_list(labels: list[str]) -> str:
        ids = [
            choice(["N1", "N99", *_ARTICLES]) + choice(labels)
            for _ in range(choice([0, 1, 5, 9]))
        ]
        return choice([" ", "  "]).join(ids) + choice(["", "", " "])

    def generate_impression() -> dict:
        day = random.randint(9, 15)
        timestamp = f"11/{day}/2019 {choice([10, 11, 12])}:{choice(['00', '59'])}:00 {choice(['AM', 'PM'])}"
        return make_impression(
            choice(_READERS),
            choice([timestamp] * 5 + [choice(_EDGE_CASE_TIMESTAMPS)]),
            generate_article_list(
                choice(
                    [["-0"], ["-0", "-1", "-1", "-1", "", "-", "-1-0", "-11", "--1"]]
                )
            ),
            generate_article_list([""]),
            str(random.randrange(12)),
            "dev" if day == 15 else "train",
        )

    rows = [generate_impression() for _ in range(count)] + [
        make_impression("U5", ts, "N2-1") for ts in _EDGE_CASE_TIMESTAMPS
    ]
    return rows + random.sample(rows, count // 10)


def _generate_news_rows(random: Random) -> list[dict]:
    choice = random.choice
    return [
        make_article(
            choice(["", "n1", *_ARTICLES]),
            choice(
                [
                    "",
                    "sports",
                    "Sports",
                    "money",
                    'a,"b"',
                    " c\nd ",
                    "civic",
                    "Other",
                    "skies",
                ]
            ),
            choice(["train", "dev", "dev", "train2"]),
            subcategory=choice(["", "one", "two"]),
            title=choice(["", "Ball game", "BALL GAME", "Bank rates", "Rain é"]),
            abstract=choice(["", "goal ball", "coin bank"]),
            title_entities=choice(_ENTITIES),
            abstract_entities=choice(_ENTITIES),
        )
        for _ in range(70)
    ]


def _generate_embedding(random: Random) -> list[float | None] | None:
    invalid = [
        None,
        [],
        [1.0],
        make_embedding(),
        make_embedding(1.0, None),
        make_embedding(float("nan")),
        make_embedding(-1e999),
    ]
    valid = [
        make_embedding(1.0, 2.0),
        make_embedding(2.0, 4.0),
        *[[random.gauss(0, 1) for _ in range(64)]] * 4,
    ]
    return random.choice([*valid, random.choice(invalid), random.choice(invalid)])


def _generate_org_rows(random: Random) -> dict[str, list[dict]]:
    choice = random.choice
    campaign_keys = [
        None,
        "Email|sale",
        "EMAIL|SALE",
        "Direct|(not set)",
        "Social|(obfuscated)",
    ]
    person_keys = [None, "ANN", "Kiosk", "É", "stranger", *map(str, range(12))]
    row_factories = {
        "org_campaigns": lambda: {
            "campaign_key": choice(campaign_keys),
            "campaign_name": "Old",
        },
        "org_people": lambda: {
            "object_name": choice(["Contact", "Lead"]),
            "user_pseudo_id": choice(person_keys),
            "last_name": "Old",
            "lifetime_revenue": choice([None, 5.0]),
            "next_best_category": choice([None, "Stale"]),
            "owner_team": choice([None, "north"]),
        },
        "org_opportunities": lambda: {
            "transaction_key": choice(
                [None, "t1 ", f"T{random.randrange(20)}", f"t{choice('123')}"]
            ),
            "campaign_key": choice(campaign_keys),
            "stage_name": "Open",
            "close_date": date(2020, 1, 1),
            "item_quantity": choice([None, 9]),
        },
        "org_members": lambda: {
            "campaign_key": choice(campaign_keys),
            choice(["contact_key", "lead_key"]): choice(person_keys),
            "status": choice([None, "Sent"]),
        },
    }
    return {
        table: [{"record_id": i, **make_row()} for i in range(40)]
        for table, make_row in row_factories.items()
    }


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write the full set of edge-case input tables to `data_dir`."""
    random = Random(seed)
    choice = random.choice
    lines = [
        "",
        "\r",
        " ",
        "\r\r",
        'a\t"b\tc"',
        *["\t".join("x" * n) + "\r" for n in range(4, 10)],
    ]
    reader_ids = [None, "", "U1\n", "U", "U" + "1" * 13, "U٧", "U999", *_READERS]
    return write_tables(
        data_dir,
        shop_events=generate_shop_rows(random),
        raw_news=_generate_news_rows(random),
        raw_behaviors=generate_behavior_rows(random),
        article_vectors=[
            {"news_id": n, "embedding": _generate_embedding(random)}
            for n in [*_ARTICLES, "N99"]
        ],
        search_requests=[
            {
                "request_id": i,
                "question": "ball",
                "embedding": _generate_embedding(random),
            }
            for i in range(12)
        ],
        profile_requests=[
            {"request_id": i, "reader_id": reader_id}
            for i, reader_id in enumerate(reader_ids)
        ],
        tsv_lines=[
            {
                "line_no": line_no,
                "split": choice(["train", "dev", "Dev"]),
                "file_name": choice(["news.tsv", "behaviors.tsv", "other.tsv"]),
                "line": choice([*lines, "\t" * 4, "a\rb\t\\\t\t\t"]),
            }
            for line_no in range(1, 120)
        ],
        **_generate_org_rows(random),
    )
