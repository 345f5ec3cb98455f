"""Generate a small dataset of edge cases.

The data is skewed: one session holds a third of the events, and many of those share a timestamp.
Gaps between events fall exactly on, and one microsecond past, every window boundary. IDs can be
null, empty, or unsafe in partition paths; event times can be days behind or hours ahead of arrival;
and sequence numbers do not follow arrival order. All IDs and malformed payloads are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from clickloom.domain import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    METRIC_TYPES,
    PRODUCT_VIEW,
)
from tests.datums import EVENT_SCHEMA, encode_event

MICROSECOND = timedelta(microseconds=1)
_BOUNDARY_DURATIONS = [
    timedelta(seconds=60),
    timedelta(minutes=5),
    timedelta(minutes=30),
    timedelta(hours=1),
]
_EVENT_GAPS = [
    timedelta(0),
    MICROSECOND,
    *[timedelta(seconds=3)] * 12,
    *_BOUNDARY_DURATIONS,
    *(bound + MICROSECOND for bound in _BOUNDARY_DURATIONS),
]
_ARRIVAL_LAGS = [
    *[timedelta(seconds=1)] * 12,
    timedelta(seconds=10),
    timedelta(seconds=10) + MICROSECOND,
]
_ARRIVAL_LAGS += [timedelta(minutes=30), timedelta(days=3), -timedelta(hours=5)]
# Sessions start shortly before midnight at week, month and reporting period boundaries.
_START_TIMES = [
    datetime(2025, month, day, 23, tzinfo=timezone.utc)
    for month, day in [(4, 23), (4, 30), (5, 15), (5, 16)]
]
_START_TIMES += [datetime(2025, 5, 24, 23, tzinfo=timezone.utc)]

_TENANTS = [*["retail-01"] * 8, *["007"] * 3, "a/b=é %41", "", None]
_CAMPAIGNS = [*["cmp-7"] * 4, "b", "b", "春", "B", "", None]
_AD_TYPES = [
    *[AD_IMPRESSION] * 7,
    *[AD_CLICK] * 5,
    *[PRODUCT_VIEW] * 4,
    *[ADD_TO_CART] * 2,
    "ad_click",
    None,
]
_SHOPPER_TYPES = [
    "view",
    "VIEW",
    "click",
    "Click",
    " view",
    "click\n",
    "AD_CLICK",
    "",
    None,
]
_STREAMS = [*["input-event-stream"] * 6, "Input-Event-Stream", "a b/c"]
_MALFORMED_PAYLOADS = [
    "",
    "null",
    "[{}]",
    "{'userId': 'u'}",
    '{"userId": "u"',
    '{"userId": "u", "eventTime": 1} x',
    "<html>",
]
_DATES = [
    None,
    *(
        date(2025, 4, 20) + timedelta(days=offset)
        for offset in (0, 3, 4, 10, 11, 12, 26, 27, 35, 41, 60)
    ),
]


def make_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ad_events = _make_ad_events(rng)
    shopper_events = _make_shopper_events(rng)
    shopper_log = [_make_shopper_record(rng, event) for event in shopper_events]
    metrics = _make_metrics(rng)
    return {
        "ad_events": ad_events,
        "ad_log": [_make_ad_record(rng, event) for event in ad_events],
        "ad_avro_log": [
            {**event, "schema_id": 1, "payload": encode_event(event)}
            for event in ad_events
        ],
        "avro_schemas": [{"schema_id": 1, "schema_json": EVENT_SCHEMA}],
        "shopper_events": _add_duplicates(rng, shopper_events),
        "shopper_log": shopper_log,
        "publish_calls": [_make_publish_call(rng, record) for record in shopper_log],
        "events": [_make_site_event(event) for event in shopper_events],
        "recent_metrics": metrics,
        "metric_updates": _add_duplicates(rng, _make_metric_updates(rng, metrics)),
        "insight_requests": [
            _make_request(rng, request_id) for request_id in range(600)
        ],
        "campaign_spend": _add_duplicates(
            rng, [_make_spend_line(rng, spend_id) for spend_id in range(40)]
        ),
        "tenant_settings": [
            dict(
                tenant_id="retail-01",
                recent_days=16,
                attribution_minutes=5,
                max_range_days=8,
                events_per_minute=6,
            ),
            dict(tenant_id="007"),
            dict(
                tenant_id="",
                recent_days=40,
                attribution_minutes=0,
                max_range_days=0,
                events_per_minute=0,
            ),
        ],
    }


def _make_ad_events(rng: random.Random) -> list[dict]:
    def make_session_events(
        ids: dict, event_ts: datetime, num_events: int, gaps: list[timedelta]
    ) -> list[dict]:
        events = []
        for _ in range(num_events):
            event_ts += rng.choice(gaps)
            context = {
                "page": rng.choice(["home", "search", "Start", "", None]),
                "device": "app",
            }
            event = {
                **ids,
                "campaign_id": rng.choice(_CAMPAIGNS),
                "product_id": rng.choice(
                    ["p1", "p1", "p2", "p3", "p4", "p5", "p6", "", None]
                ),
                "event_type": rng.choice(_AD_TYPES),
                "ts": event_ts if rng.random() > 0.02 else None,
                "arrival_ts": event_ts + rng.choice(_ARRIVAL_LAGS),
                "context": rng.choice(
                    [context, context, {**context, "referrer": "direct"}, {}, None]
                ),
                "amount": rng.choice(
                    [Decimal("10.01"), Decimal("-3.50"), Decimal("123456.78"), None]
                ),
            }
            events.append(event)
        return events

    crawler_ids = {
        "tenant_id": "retail-01",
        "user_id": "crawler",
        "session_id": "endless",
    }
    events = make_session_events(crawler_ids, _START_TIMES[1], 250, [timedelta(0)])
    for start_ts in _START_TIMES:
        events += make_session_events(
            crawler_ids, start_ts, 40, _EVENT_GAPS
        ) + make_session_events(crawler_ids, start_ts, 50, [timedelta(seconds=1)])
        for _ in range(24):
            ids = {
                "tenant_id": rng.choice(_TENANTS),
                "user_id": rng.choice([*(f"u{n}" for n in range(16)), "é", "", None]),
                "session_id": rng.choice(
                    [*(f"s{n}" for n in range(90)), *["", None] * 3]
                ),
            }
            events += make_session_events(
                ids, start_ts, rng.randint(1, 18), _EVENT_GAPS
            )
    for event in rng.sample(events, 40):
        for _ in range(3):
            event = {
                **event,
                "arrival_ts": event["arrival_ts"]
                + rng.choice([*_EVENT_GAPS[-8:], timedelta(0)]),
            }
            events.append(event)
    return _assign_random_ids(rng, events, "seq")


def _make_shopper_events(rng: random.Random) -> list[dict]:
    events = []
    for start_ts in _START_TIMES:
        for user_id in [*["anonymous"] * 5, "1", "2", "3", " 3", "é", "", None]:
            event_ts = start_ts + timedelta(milliseconds=rng.choice([0, 1, 77]))
            for _ in range(rng.randint(1, 20)):
                event_ts += timedelta(
                    milliseconds=rng.choice(
                        [0, 1, 900, 900, 300_000, 300_001, 1_800_000, 1_800_001]
                    )
                )
                epoch_ms = round(event_ts.timestamp() * 1000)
                events.append(
                    {
                        "arrival_ts": event_ts + rng.choice(_ARRIVAL_LAGS),
                        "shard": rng.randrange(3),
                        "user_id": user_id,
                        "event_type": rng.choice(_SHOPPER_TYPES),
                        "event_time": epoch_ms if rng.random() > 0.02 else None,
                    }
                )
    return _assign_random_ids(rng, events, "seq")


def _make_ad_record(rng: random.Random, event: dict) -> dict:
    tz = timezone(
        rng.choice([timedelta(0), timedelta(hours=5, minutes=30), -timedelta(hours=4)])
    )
    body = {
        name: event[name]
        for name in ("tenant_id", "campaign_id", "user_id", "session_id", "event_type")
    }
    body["timestamp"] = event["ts"] and event["ts"].astimezone(tz).isoformat().replace(
        "+00:00", "Z"
    )
    body["context"] = event["context"]
    if rng.random() < 0.2:
        invalid_timestamps = [
            {"timestamp": value}
            for value in ("2025-02-30T10:00:00Z", "2025-05-01T10:00:00", 1746093600000)
        ]
        body |= rng.choice(
            [
                *invalid_timestamps,
                {"user_id": 12},
                {"context": "n/a"},
                {'e"x': [1.5]},
                {"product_id": {"a": True}},
            ]
        )
    record = {
        "seq": event["seq"],
        "arrival_ts": event["arrival_ts"],
        "producer": rng.choice(["web", "", None]),
    }
    return {**record, "payload": _make_payload(rng, body)}


def _make_shopper_record(rng: random.Random, event: dict) -> dict:
    body = {
        "userId": event["user_id"],
        "eventType": event["event_type"],
        "eventTime": event["event_time"],
    }
    if rng.random() < 0.1:
        body |= rng.choice(
            [{"userId": 1}, {"eventTime": "17"}, {"eventTime": 17.5}, {"UserId": "x"}]
        )
    partition_key = rng.choice(["user-1", "user-1", f"ké{rng.randrange(200)}"])
    record = {name: event[name] for name in ("seq", "arrival_ts", "shard")}
    return {
        **record,
        "stream_name": rng.choice(_STREAMS),
        "partition_key": partition_key,
        "payload": _make_payload(rng, body),
    }


def _make_payload(rng: random.Random, body: dict) -> str:
    return (
        rng.choice(_MALFORMED_PAYLOADS)
        if rng.random() < 0.04
        else json.dumps(body, ensure_ascii=rng.random() < 0.5)
    )


def _make_publish_call(rng: random.Random, record: dict) -> dict:
    call = {
        **record,
        "call_id": record["seq"],
        "received_ts": record["arrival_ts"].replace(minute=0, second=0),
    }
    blank_overrides = [
        {name: value}
        for name in ("stream_name", "partition_key", "payload")
        for value in ("", " ", None)
    ]
    return call | (rng.choice(blank_overrides) if rng.random() < 0.2 else {})


def _make_site_event(event: dict) -> dict:
    user_id = None if event["user_id"] is None else len(event["user_id"])
    return {
        "event_id": event["seq"],
        "ts": event["arrival_ts"],
        "user_id": user_id,
        "event_type": event["event_type"],
    }


def _make_metrics(rng: random.Random) -> list[dict]:
    return [
        {
            "tenant_id": tenant,
            "campaign_id": campaign,
            "metric_date": date(2025, 4, 24) + timedelta(days=day),
            "metric_type": metric,
            "metric_value": rng.choice([None, 0, 3, 10, 10, 30, 31]),
        }
        for tenant, campaigns in {
            "retail-01": ["cmp-7", "", *"abcdefghijkB春"],
            "007": ["b"],
            "": ["cmp-7"],
        }.items()
        for campaign in campaigns
        for metric in (*METRIC_TYPES, "other")
        for day in range(41)
        if rng.random() < 0.85 and not (campaign == "a" and 10 < day < 25)
    ]


def _make_metric_updates(rng: random.Random, metrics: list[dict]) -> list[dict]:
    target_rows = [
        *[metrics[20]] * 20,
        *rng.sample(metrics, 40),
        {**metrics[25], "campaign_id": "new"},
    ]
    updates = [
        {
            **rng.choice(target_rows),
            "metric_value": rng.randrange(4),
            "emitted_ts": _START_TIMES[0] + timedelta(hours=hour),
        }
        for hour in range(300)
    ]
    return _assign_random_ids(rng, updates, "update_id")


def _make_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "tenant_id": rng.choice([*_TENANTS, "unknown"]),
        "campaign_id": rng.choice([*_CAMPAIGNS, "  ", "\t"]),
        "metric_type": rng.choice([*METRIC_TYPES * 4, "other"]),
        "start_date": rng.choice([*_DATES, *_DATES[:4]]),
        "end_date": rng.choice(_DATES),
    }


def _make_spend_line(rng: random.Random, spend_id: int) -> dict:
    ids = {
        "tenant_id": rng.choice(_TENANTS),
        "campaign_id": rng.choice([*_CAMPAIGNS, "unseen"]),
    }
    return {
        "spend_id": spend_id,
        **ids,
        "spend": rng.choice([Decimal("7.25"), Decimal("7.25"), Decimal("-7.25"), None]),
    }


def _assign_random_ids(
    rng: random.Random, rows: list[dict], id_column: str
) -> list[dict]:
    return [
        {**row, id_column: row_id}
        for row, row_id in zip(rows, rng.sample(range(10**12), len(rows)))
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 10) * 2
