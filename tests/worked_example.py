"""Synthetic bicycle shop and local newspaper data, small enough to verify every metric by hand.

The shop has five orders:

    order   shopper  day     revenue  session             products
    R-7     kiosk    Nov  4       80  kiosk.2 Direct      Chain, Pump
    r-7     Kiosk    Nov  4       33  Kiosk.1 Social      Chain, Pump, Lamp
    R-8     kiosk    Dec  9       88  kiosk.3 Affiliates  Helmet
    (no id) phone    Jan 12        -  none                Lamp
    R-9     kiosk    Jan 27       22  kiosk.4 Direct      Chain, Pump

IDs are case-sensitive: 'kiosk' and 'Kiosk' are distinct shoppers, and 'R-7' and 'r-7' are distinct
orders. 'laptop' sends a duplicate of R-8 with the same timestamp as 'kiosk', which the tie-breaker
drops. 'tablet' adds a Saddle to the cart and never returns, and 'watch' has no events within the
reporting period.

The newspaper's impression log ends on 14 March at 18:30 with an empty impression. U20 is still
clicking, U300 visits without clicking, U4000 was last seen exactly 49 hours before the log ends,
and U5 has only one active day.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

from tests.rows import (
    make_article,
    make_event,
    item,
    make_impression,
    make_purchase,
    make_embedding,
    write_tables,
)

_CHAIN = item("Chain", "Parts", 12.0)
_PUMP = item("Pump", "Tools", 9.0)
_LAMP = item("Lamp", "Safety", 14.0)
_HELMET = item("Helmet", "Safety", 88.0)
_SADDLE = item("Saddle", "Parts", 41.0)
_WITHHELD = item("<Other>", "(not set)", 1.0)

_BANNER_TAG = ("ridemag", "banner", "Thaw")
_AFFILIATE_TAG = ("cycleclub", "affiliate")
_VIDEO_TAG = ("YouTube", "video", "thaw")


def _make_shop_events() -> list[dict]:
    first_order = make_purchase(
        "kiosk", "2020-11-04T16:20:00", "R-7", 80.0, _CHAIN, _PUMP, session=2
    )
    return [
        make_event(
            "kiosk",
            "2020-11-03T07:45:00",
            "view_item",
            1,
            _BANNER_TAG,
            _BANNER_TAG[:2],
            items=[_CHAIN],
        ),
        make_event(
            "kiosk", "2020-11-04T16:05:00", "add_to_cart", 2, items=[_CHAIN, _SADDLE]
        ),
        make_event(
            "kiosk", "2020-11-04T16:10:00", "begin_checkout", 2, user_id="staff"
        ),
        first_order,
        first_order,
        make_purchase(
            "kiosk",
            "2020-12-09T11:11:00",
            "R-8",
            88.0,
            _HELMET,
            session=3,
            tag=_AFFILIATE_TAG,
        ),
        make_purchase(
            "kiosk",
            "2021-01-27T08:30:00",
            "R-9",
            22.0,
            _CHAIN,
            _PUMP,
            _WITHHELD,
            session=4,
        ),
        # Timestamps tie, so the session takes its campaign tag from the event whose name sorts first.
        make_event(
            "Kiosk",
            "2020-11-04T16:20:00",
            "view_item",
            1,
            _AFFILIATE_TAG,
            items=[_CHAIN],
        ),
        make_event(
            "Kiosk", "2020-11-04T16:20:00", "add_to_cart", 1, _VIDEO_TAG, _VIDEO_TAG[:2]
        ),
        make_purchase("Kiosk", "2020-11-04T16:20:00", "r-7", 33.0, _CHAIN, _PUMP, _LAMP)
        | {"user_id": "staff"},
        make_event(
            "laptop",
            "2020-12-09T11:00:00",
            "begin_checkout",
            6,
            _BANNER_TAG,
            _BANNER_TAG[:2],
        )
        | {"user_id": "ana"},
        make_purchase(
            "laptop", "2020-12-09T11:11:00", "R-8", 500.0, session=6, user_id="staff"
        ),
        make_event(
            "phone",
            "2020-11-20T21:00:00",
            session=None,
            user_id="(not set)",
            won_by=_AFFILIATE_TAG,
        ),
        make_purchase(
            "phone", "2021-01-12T22:15:00", "(data deleted)", None, _LAMP, session=None
        ),
        make_event(
            "tablet",
            "2021-01-01T13:00:00",
            "add_to_cart",
            1,
            _VIDEO_TAG,
            _VIDEO_TAG[:2],
        )
        | {"items": [_SADDLE], "user_id": "Ana", "device": {"category": "tablet"}},
        make_purchase("watch", "2021-02-01T00:00:00", "R-10", 999.0),
    ]


_ARTICLES = [
    make_article(
        "N71", "harbour", subcategory="ferries", title="Night ferry to Skarholm"
    ),
    make_article(
        "N71", "council", "dev", title="An edit that the train split overrules"
    ),
    make_article(
        "N72", "harbour", subcategory="fishing", title="Night catch of herring"
    ),
    make_article(
        "N80",
        "council",
        subcategory="budget",
        title="Budget vote",
        abstract="A long night.",
    ),
    make_article("N90", "Council", title="Mayor opens the bridge"),
    make_article("N99", "", title="Notices"),
]

_IMPRESSIONS = [
    make_impression("U20", "3/10/2022 7:00:00 AM", "N71-1 N80-0", "N90", "11"),
    make_impression(
        "U20",
        "3/14/2022 12:00:00 AM",
        "N80-1  N80-1 N90-1 N72",
        "N71 N72 N71 N80",
        "11",
    )
    | {"split": "dev"},
    make_impression("U300", "3/10/2022 7:00:00 AM", "N72-1 N71-1", "N404 N80", "12"),
    make_impression("U300", "3/13/2022 9:15:00 PM", "N80-0", "", "13"),
    make_impression("U4000", "3/11/2022 1:00:00 PM", "N71-0", "N90", "14"),
    make_impression("U4000", "3/12/2022 5:30:00 PM", "N404-0", "N90", "15"),
    make_impression("U5", "3/12/2022 5:30:00 PM", "N71-1", "", "16"),
    make_impression("U5", "3/14/2022 6:30:00 PM", "", "", "17"),
    make_impression("U5", "3/32/2022 6:30:00 PM", "N72-1", "", "18"),
]

_EMBEDDINGS = {
    "N71": make_embedding(2.0),
    "N72": make_embedding(3.0, 4.0),
    "N80": make_embedding(0.0, 1.0),
    "N90": make_embedding(),
}

# Records that already exist in the CRM before the load.
_STORED_PEOPLE = [
    {
        "record_id": 1,
        "object_name": "Contact",
        "user_pseudo_id": "PHONE",
        "last_name": "Old",
    }
    | {"sessions": 9, "next_best_category": "Bags", "owner_team": "north"},
    {
        "record_id": 2,
        "object_name": "Lead",
        "user_pseudo_id": "kiosk",
        "last_name": "Old",
    },
]
_STORED_ORDERS = [
    {
        "record_id": record_id,
        "transaction_key": key,
        "stage_name": "Open",
        "amount": 5.0,
    }
    | {"close_date": date(2020, 1, 1), "owner_team": "south"}
    for record_id, key in ((1, "r-8"), (2, None))
]
_STORED_MEMBERS = [
    {
        "record_id": 1,
        "campaign_key": "social|THAW",
        "lead_key": "Tablet",
        "status": "Sent",
    },
    {
        "record_id": 2,
        "campaign_key": "Display|Thaw",
        "lead_key": "kiosk",
        "status": "Sent",
    },
]


def write_example_tables(data_dir: Path) -> str:
    """Write the example input tables to `data_dir` and return its path."""
    return write_tables(
        data_dir,
        shop_events=_make_shop_events(),
        raw_news=_ARTICLES,
        raw_behaviors=_IMPRESSIONS,
        article_vectors=[
            {"news_id": news_id, "embedding": embedding}
            for news_id, embedding in _EMBEDDINGS.items()
        ],
        search_requests=[
            {"request_id": 1, "question": "boats", "embedding": make_embedding(5.0)}
        ],
        org_people=_STORED_PEOPLE,
        org_opportunities=_STORED_ORDERS,
        org_members=_STORED_MEMBERS,
    )
