"""Boundary-value and malformed rows to add to the sample tables.

All names, identity numbers and corrupted messages here are synthetic test data.
"""

import json
from datetime import UTC, datetime, timedelta
from itertools import count, pairwise

START = datetime(2024, 12, 31, 22, tzinfo=UTC)
END_SECONDS = 6 * 3600
TICK = 0.000001

# LOW sorts before HIGH in code point order, but after it in UTF-16 order.
LOW, HIGH = "～", "\U0001f514"
SPECIAL_CHARS_TEXT = 'it\'s "x" \\ \t\x1f é ' + HIGH
EDGE_CASE_NUMBERS = '"huge":1e400,"long":1234567890123456789e0,"many":[-0.0, 1.50 ,{"tiny":1E-400}],"text":"[1.0]"'


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def array(*elements, **options) -> str:
    return json.dumps(list(elements), **options)


def warning(tid="t", mid="m", did="d") -> dict:
    return {"tid": tid, "mid": mid, "did": did}


PAYLOADS_WITHOUT_ELEMENTS = [
    *("", " \t\r\n", "null", " null ", "[]", "[ \n]"),
    *('{"tid":"t"}', "1", '"text"', "true"),
    *("[null]", '[{"tid":"t"},1]', '[{"tid":"t"},[]]', '[[{"tid":"t"}]]', '[""]'),
    *("[", '[{"tid":"t"}', '[{"tid":"t', "prose", "01"),
]


def _topic_records() -> list[tuple]:
    offsets = count(-70, 3)

    def make_record(
        seconds, payload, key="gw-odd", delay=1.0, topic="test", partition=90
    ):
        sent_at = None if delay is None else at(seconds - delay)
        return (topic, partition, next(offsets), key, payload, sent_at, at(seconds))

    def make_series(mid, *seconds):
        return [
            make_record(second, array(warning(mid=mid)), key=f"gw-{mid}")
            for second in seconds
        ]

    edge_case_keys = array(
        {},
        {"TID": "t"},
        warning(7, True, "null"),
        warning("", "", ""),
        warning(None, SPECIAL_CHARS_TEXT, " d"),
        {"via": warning(), "did": "d"},
    )
    chain = [warning("chain", did=f"c{index}") for index in range(41)]
    resent_payload = array(warning(mid="resent"), warning(mid="resent"))
    tied_payload = array(
        *(warning("ties", mid, did) for mid in (None, HIGH, LOW) for did in (HIGH, LOW))
    )
    return [
        *(
            make_record(index, payload)
            for index, payload in enumerate([None, *PAYLOADS_WITHOUT_ELEMENTS])
        ),
        make_record(30, edge_case_keys),
        make_record(31, " \r\n" + array(warning(), indent=1)),
        make_record(32, array(warning()) + "\r"),
        *[make_record(33, tied_payload) for _ in range(6)],
        *make_series("span", 40 - TICK, 40, 60 - TICK, 60),
        *make_series("burst", 100, 160, 220 + TICK, 220 + TICK, 280),
        *make_series("silence", 300, 2100, 3900 + TICK, END_SECONDS - 1800),
        *make_series("lasting", END_SECONDS - 1800 - TICK),
        *make_series("kept", END_SECONDS - 7200, END_SECONDS - 3600),
        *make_series("expired", END_SECONDS - 3600 - TICK),
        *make_series("restarted", END_SECONDS - 3600 - TICK, END_SECONDS),
        *make_series("midnight", 7200 - TICK, 7200),
        *(
            make_record(400, array(warning("clock")), delay=delay)
            for delay in (None, -60 - TICK, -60, 120, 120 + TICK, 1.8e9)
        ),
        *(
            make_record(500 + delay, resent_payload, key, delay)
            for delay in (0, 9000)
            for key in (None, "")
        ),
        *(make_record(500, resent_payload, delay=None) for _ in range(2)),
        *[make_record(501, resent_payload, delay=None)] * 2,
        make_record(600, array(*[warning(mid="storm")] * 9)),
        make_record(620, array(*[warning(mid="storm")] * 991)),
        *[make_record(700, array(warning(mid="copied")))] * 400,
        *(
            make_record(800 + index, array(*edge))
            for index, edge in enumerate(pairwise(chain))
        ),
        make_record(3600, array(warning()), topic="edge"),
        make_record(3599, array(warning()), topic="edge"),
        make_record(3600, None, key=None, topic="edge"),
        make_record(3600, array(warning()), topic="edge", partition=91),
        make_record(3600, array(warning()), topic="test ", partition=91),
        ("test", 90, 2**62, None, "[]", None, at(0)),
        *(
            make_record(900, payload, topic="words", partition=-3)
            for payload in (None, "", ",,", ",a", "a,,b,,", "a,\n", " a ,A", "é,é")
        ),
    ]


def _person_lines() -> list[tuple]:
    ages = [
        34.75,
        -0.5,
        "25",
        "-1",
        "007",
        2**31 - 1,
        2**31 - 0.5,
        2**31,
        -(2**31) - 1,
        1e30,
    ]
    ages += ["", None, " 5", "5\n", "+5", "34.75", "1e2", "٥", True, [1], {"age": 1}]
    names = [
        "Ann",
        "ann",
        "ann ",
        " ann",
        "ÉMILE",
        "émile",
        "émile",
        SPECIAL_CHARS_TEXT,
        "",
        "null",
        None,
        7,
    ]
    lines = [
        *PAYLOADS_WITHOUT_ELEMENTS,
        "1 ",
        "first\r\nsecond\r1",
        array(*({"name": "ages", "sex": "F", "age": age} for age in ages)),
        array(*({"name": name, "age": 30} for name in names)),
        array(
            {"name": "late", "age": "?"},
            {"name": "late", "age": 2},
            {"name": "late", "age": 3},
        ),
        array({"name": "late", "sex": "M", "age": 2}, {"name": "ageless"}, {}),
        array(*({"name": name} for name in (None, HIGH, LOW))),
        *(
            array({"name": "hot", "sex": "FM"[index % 2], "age": index % 3})
            for index in range(300)
        ),
    ]
    return [(10**9 + index, at(index * 10), line) for index, line in enumerate(lines)]


def _tenant_files() -> list[tuple]:
    def make_event(event_id, **fields):
        return {
            "tenantId": 7,
            "eventId": event_id,
            "eventType": "visit",
            "memberId": "u",
        } | fields

    timestamps = [
        "2024-02-29T15:59:59.999999999Z",
        "2024-02-29T16:00:00Z",
        "2024-03-10T02:30:00.5Z",
    ]
    timestamps += [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "",
        None,
        5,
    ]
    timestamps += [
        "2024-01-01T00:00:00.Z",
        "2024-01-01T00:00:00.0123456789Z",
        "2024-01-01T00:00:00Z\n",
    ]
    amounts = [
        1.005,
        -1.005,
        "2.345",
        7,
        1e15,
        1e16,
        "1e3",
        " 1",
        "1,5",
        "",
        True,
        None,
        [1],
    ]
    contents_by_path = {
        f"odd/{'档' * 30}.json": array(
            make_event("e5"), make_event("e5", tenantId=7.0)
        ),
        "odd/numbers.json": f'[{{"tenantId":7,{EDGE_CASE_NUMBERS}}}]',
        **{
            f"odd/empty {index}.json": text
            for index, text in enumerate(PAYLOADS_WITHOUT_ELEMENTS)
        },
        "odd/times.json": array(
            *(make_event(None, occurredAt=timestamp) for timestamp in timestamps),
            indent=2,
        ),
        "odd/amounts.json.gz": array(
            *(make_event(None, amount=amount) for amount in amounts)
        ),
        f"_odd/.{LOW}.json": array(
            make_event("e1"), make_event("e1", eventType="second"), make_event("e2")
        ),
        f"_odd/.{HIGH}.json": array(
            make_event("e1", tenantId="7", eventType="corrected")
        ),
        "odd/a+b%20:*[x].json": array(
            {},
            make_event("e3", tenantId=None),
            make_event("e3", tenantId="null"),
            make_event("", tenantId="a/b é", profile={"name": 5, "tags": [None]}),
            make_event(
                "e4",
                profile='{"name":"quoted"}',
                big=2**63 - 1,
                note=SPECIAL_CHARS_TEXT,
                gone=None,
            ),
        ),
    }
    return [(path, at(0), text) for path, text in contents_by_path.items()]


EVENT_BODIES = [
    *("", "null", "[]", '[{"tid":"t"}]', '{"tid":"t"', "{}", '{\r\n"tid":"t"\r}'),
    '{"T_ID":"t","m-id":"burst","DID":"d","Times":"3","CREATE-AT":"soon"}',
    '{"tid":"first","tId":"t","mid":"burst","did":"d","times":null,"id":null}',
    '{"id":-5,"tid":"replaced once","times":1}',
    '{"id":"-5","tid":"replaced twice"}',
    '{"id":-999999,"tid":"unknown id","times":-9223372036854775808}',
    *('{"id":"new"}', '{"id":""}', '{"times":1.5}', '{"times":9223372036854775808}'),
    '{"times":true}',
]


def _http_posts() -> list[tuple]:
    lenient_bodies = [
        "[{'tid':'it\\'s',mid:\"m\",did:'\"d\"'}]",
        "{tId:'lenient','times':'4'}",
    ]
    high_precision_body = (
        '[{"tid":"t","tid":"last","n":12345678901234567890.125,"via":{"a":1,"a":2}}]'
    )
    numeric_bodies = [
        f"{{{EDGE_CASE_NUMBERS}}}",
        f"[{{{EDGE_CASE_NUMBERS}}}]",
        '{"times":5.0}',
    ]
    numeric_bodies += [
        array(warning(10**40 + 1), warning(10**40 + 2)),
        "[{a1:2.0,'b':'\\',3.0]'}]",
    ]
    bodies = [
        None,
        *PAYLOADS_WITHOUT_ELEMENTS,
        *EVENT_BODIES,
        *lenient_bodies,
        high_precision_body,
        *numeric_bodies,
    ]
    posts = [
        (path, body) for path in ("/kafka/producer", "/sendMsg") for body in bodies
    ]
    posts += [("/sendmsg", "{}"), ("", None)]
    return [(10**9 + index, at(index), *post) for index, post in enumerate(posts)]


def _queue_messages() -> list[tuple]:
    ids = count(10**9)
    count_bodies = [
        '{"name":"twice","count":9}',
        '{"name":"twice","count":"2"}',
        '{"count":4}',
    ]
    count_bodies += [
        '{"name":"new","count":-1}',
        '{"name":"new"}',
        '{"Name":"x","count":1.5}',
        "[]",
    ]
    burst_body = json.dumps(warning(mid="burst"))
    return [
        *((next(ids), "event", at(200), body) for body in EVENT_BODIES),
        *(
            (next(ids), "event", at(second), burst_body)
            for second in (100 - TICK, 100, 400, 400 + TICK)
        ),
        *((next(ids), "event", at(second), burst_body) for second in (580, 580 + TICK)),
        *[(next(ids), "event", at(700), json.dumps(warning(mid="copied") | {"id": 1}))]
        * 150,
        *(
            (next(ids), "name_count", at(-index), body)
            for index, body in enumerate(count_bodies)
        ),
        (next(ids), "Event", at(0), "{}"),
    ]


def _exchange_messages() -> list[tuple]:
    routing_keys = ["", ".", "..", "a", "a.", ".a", "a.b", "a..b", "a.x.y.b"]
    routing_keys += ["ab", "a\nb", "*", "#", "a+(b"]
    routes = [
        (exchange, key)
        for exchange in ("odd", "direct", "unbound")
        for key in routing_keys
    ]
    rows = [
        (10**9 + index, *route, at(index), "é") for index, route in enumerate(routes)
    ]
    return rows + rows[::2]


def _queue_bindings() -> list[tuple]:
    patterns = [
        "",
        ".",
        "*",
        "*.*",
        "a.#",
        "#.b",
        "a.#.b",
        "#.#.a",
        "a.*.b",
        "a+(b",
        "a*",
        "\\",
    ]
    queues = ["", "007", "a/b=c é", "q" * 300]
    return [
        *(
            ("odd", "topic", key, queues[index % 4])
            for index, key in enumerate(patterns)
        ),
        ("direct", "direct", "a", "never"),
    ]


def _stored_events() -> list[tuple]:
    timestamps = [
        "2024-12-01 00:00:00",
        "2024-11-30 23:59:59",
        "2024-09-27 00:30:00",
        None,
        None,
    ]
    timestamps += [
        "2024-03-01 01:30:00",
        "2024-02-30 00:00:00",
        "2024-1-01 00:00:00",
        "",
        "",
    ]
    timestamps += [
        "2024-10-01 24:00:00",
        "2024-10-01 00:00:00\n",
        "2024-10-01 00:00:00",
    ]
    daily_timestamps = [f"2024-12-0{day} 08:00:00" for day in range(1, 5)]
    totals = [5, 5, None, 2, 2, 0, -1, 2**40, 3, 3, 4, 6, None]
    return [
        *(
            (-20 + index, "t", "m", None, total, timestamp, timestamp)
            for index, (total, timestamp) in enumerate(
                zip(totals, timestamps, strict=True)
            )
        ),
        (-5, SPECIAL_CHARS_TEXT, "", "null", None, None, " "),
        (-4, "t", "span", "d", 100, "2024-10-01 00:00:00", None),
        (2**62, None, None, None, None, None, None),
        *(
            (
                -10_000 + 7 * index,
                "hot",
                "m",
                "d",
                index % 90,
                daily_timestamps[index // 100],
                None,
            )
            for index in range(301)
        ),
    ]


def _student_upserts() -> list[tuple]:
    ids = count(10**9)

    def make_upsert(card_id, columns, name=None, identity_number=None, age=None):
        return (next(ids), at(0), card_id, columns, name, identity_number, age)

    return [
        make_upsert(None, ["name"], "no key"),
        make_upsert(-1, [], "stray", "stray", 1),
        make_upsert(-1, ["Name", None, "age"], "stray"),
        make_upsert(-2, ["name"], "Kim"),
        *[make_upsert(-2, ["name"])] * 2,
        make_upsert(-2, ["name", "identy_num"], "Kim ", "pending"),
        make_upsert(-9, []),
        *(
            make_upsert(-8, ["age"] if n % 40 else ["name"], str(n), age=n // 3)
            for n in range(200)
        ),
        *(
            make_upsert(
                -100 - (n + 1) // 2, ["identy_num"], identity_number=f"n{n // 2}"
            )
            for n in range(80)
        ),
    ]


EDGE_CASE_ROWS = {
    "topic_records": _topic_records(),
    "person_lines": _person_lines(),
    "tenant_files": _tenant_files(),
    "http_posts": _http_posts(),
    "queue_messages": _queue_messages(),
    "exchange_messages": _exchange_messages(),
    "queue_bindings": _queue_bindings(),
    "stored_events": _stored_events(),
    "stored_persons": [
        *[("twice", "F", 30)] * 2,
        *((None, sex, age) for sex in (None, HIGH, LOW) for age in (None, -1)),
        (SPECIAL_CHARS_TEXT, "null", None),
        ("ann", None, -(2**31)),
        ("unsound", "", 0),
    ],
    "stored_name_counts": [
        *[("hot", 1)] * 60,
        *(
            ("twice", 5),
            ("twice", None),
            (None, -3),
            ("unsound", 0),
            ("ANN  ", 1),
            ("null", None),
        ),
    ],
    "students": [
        (-1, None, None),
        (-2, {"name": "Kim", "identy_num": ""}, {"age": 999}),
        (-3, {"name": SPECIAL_CHARS_TEXT, "identy_num": "pending"}, {"age": None}),
        (-4, {"name": "", "identy_num": ""}, None),
        *(
            (-1000 - index, {"name": None, "identy_num": "shared"}, None)
            for index in range(150)
        ),
        (2**63 - 1, {"name": None, "identy_num": "n0"}, None),
    ],
    "student_upserts": _student_upserts(),
}
