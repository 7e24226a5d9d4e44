"""Small tables of edge-case rows that are likely to break a job.

All posts, names and documents are synthetic test data, and many are deliberately malformed.
"""

import json
from datetime import datetime, timedelta
from itertools import cycle, product

NAN, INFINITY = float("nan"), float("inf")

# Ordinary timestamps plus ones in a DST gap or overlap in Los Angeles, the test session time zone.
TIMES = [
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 11, 1, 1, 30, 0, 1),
    datetime(2020, 4, 1, 23, 59, 59, 999999),
    datetime(2020, 4, 2),
    datetime(1969, 12, 31, 23, 55),
    None,
]

TEXTS = [
    None,
    "",
    " ",
    "null",
    "NA",
    "\\N",
    '""',
    "  padded covid19  ",
    "#COVID19 news",
    "#Covid19",
    "coronavirus or covid19",
    "covid-19 COVİD19 ｃｏｖｉｄ１９ coronavírus",
    "\N{KELVIN SIGN}elvin İstanbul covid19",
    "RT @ann: covid19",
    "ALERT covid19",
    "covid19 éRT_ xRT RTé",
    "https://a.example/x-RT covid19",
    "https://a.example/xRT covid19",
    "@ann #a #covid19",
    "@ann bo@example.com covid19",
    "x&#62;y &#39;s #a #covid19",
    "&#39;&#39;&#39; covid19 &amp;lt;3 &amp;amp; &AMP; wait\\u2026",
    'covid19 said "hi", \\ and\r\nleft\rearly\n',
    '"covid19',
    "covid19\x00 a,\x00b \ufeff \u2028 😀 café",
    "http://a.example/b http://a.example/bc?d=1 HTTPS://A.EXAMPLE covid19",
    "the THE of it's covid19 " + "long words again " * 3000 + "end",
    "two  spaces\ttab\x0bvertical\x0cfeed no\xa0break ΟΔΟΣ ",
    "\t\n",
]

COUNTS = [
    *(
        None,
        "",
        "n/a",
        "12",
        " 12 ",
        "+12",
        "-12",
        "0012",
        "12.",
        "12.7",
        "-0.9",
        ".5",
        "1.2.3",
    ),
    *(
        "1,204",
        "1e3",
        "12\n",
        "\t12",
        "１２",
        "2147483647",
        "2147483648",
        "-2147483648",
    ),
    *("2147483647.9", "0" * 30 + "7", "9" * 30),
]
DATES = [
    *("2020-04-01", "2020-04-02"),
    *(None, "", "2020-4-2", "2020-02-30", "2020-04-01 ", "0000-01-01"),
]
NAMES = [None, "", "Avon", "avon", "Avon ", "Brook", "Émil", "￮", "😀", 'a,"b"\nc']


def _make_status_json(**overrides) -> str:
    status = {
        "id": 1,
        "created_at": "Fri May 01 18:03:11 +0200 2020",
        "text": "short covid19",
        "user": {"screen_name": "ann"},
        "source": "web",
        "lang": "en",
    }
    return json.dumps(status | overrides)


PAYLOADS = [
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "\xa0",
        "null",
        "420",
        "[]",
        "{}",
        '{"limit":{"track":3}}',
    ),
    *(
        _make_status_json()[:-1],
        _make_status_json() + "x",
        _make_status_json() * 2,
        _make_status_json() + "]",
        f"{_make_status_json()},{_make_status_json()}",
    ),
    *(
        f"[{_make_status_json()}]",
        f" {_make_status_json()}\r\n",
        _make_status_json().replace('"', "'"),
    ),
    _make_status_json().replace('"id"', '"ID"'),
    _make_status_json().replace("{", '{"extra":1,"extra":2,', 1),
    *(
        _make_status_json(id=value)
        for value in (None, "1", 1.0, 1e3, True, [1], 2**63 - 1, 2**63, -(2**63))
    ),
    *(
        _make_status_json(text=value)
        for value in (5, {"a": "covid19"}, ["covid19"], *TEXTS)
    ),
    *(
        _make_status_json(user=value)
        for value in (None, "ann", {}, {"screen_name": 7}, {"screen_name": ""})
    ),
    *(
        _make_status_json(source=5),
        _make_status_json(lang=["en"]),
        _make_status_json(lang="EN"),
    ),
    *(
        _make_status_json(extended_tweet=value)
        for value in (
            None,
            {},
            "x",
            0,
            [],
            {"full_text": 1},
            {"full_text": "long covid19"},
        )
    ),
    *(
        _make_status_json(created_at=value)
        for value in (
            *(None, 5, "", "just now", "Fri Apr 31 10:00:00 +0000 2020"),
            *("Mon May 01 18:03:11 -0730 2020", "Sun Mar 08 02:30:00 +0000 2020"),
            *("Sun Nov 01 09:30:00 +0000 2020", "Fri May 1 18:03:11 +0000 2020"),
            *("Fri MAY 01 18:03:11 +0000 2020", "Fri May 01 18:03:60 +0000 2020"),
            *("Fri May 01 18:03:11 UTC 2020", "Fri May 01 18:03:11 +0000 2020\n"),
        )
    ),
]

TRAINING_LINES = [
    *(
        None,
        "",
        "polarity,id,date,query,user,text",
        "4,1,d,q,u",
        "4,1,d,q,u,",
        '4,1,d,q,u,""',
    ),
    *(
        "4,1,d,q,u,plain",
        '"0","x","d","q","u","a, ""b"" \\"',
        "4,,,,, padded ,extra,more",
    ),
    *(
        '4,1,d,q,u,"unclosed, still',
        '4,1,d,"q,u,swallowed',
        '4,1,d,q,u,"',
        '4,1,d,q,u,"a""',
    ),
    *(
        '4,1,d,q,u,""""',
        "+4,1,d,q,u,t",
        "-0,1,d,q,u,t",
        " 4,1,d,q,u,t",
        "4.0,1,d,q,u,t",
    ),
    *(
        "2147483648,1,d,q,u,t",
        "#4,1,d,q,u,t",
        "4,1,d,q,u,null",
        '4,1,d,q,u,"two\nlines"',
    ),
]


def _make_feed_bodies(feed: str) -> list[str | None]:
    case_counts = [7, None, "n/a", "7", 7.0, 7.5, True, [7], {"a": 7}, 2**63, -1, 2**40]
    dates = ["2020-04-13T00:00:00Z", "2020-04-14T00:00:00Z", "2019-12-31", None, 2020]
    if feed == "summary":
        keys = ("Country", "TotalConfirmed", "Date", "NewConfirmed")
        values = zip([*NAMES, 5] * 6, cycle(case_counts), cycle(dates), cycle([1, "x"]))
    elif feed == "timeline":
        keys = ("countrycode", "cases", "date")
        values = zip(cycle(["NA", None]), [*COUNTS, 12] * 3, cycle([*DATES, 5]))
    else:
        keys = ("Province", "Confirmed", "Date")
        values = zip([*NAMES, 5] * 7, cycle(case_counts), cycle(dates))
    records = [dict(zip(keys, row)) for row in values]
    malformed_records = [
        None,
        5,
        "x",
        [records[2]],
        {},
        {key.upper(): "x" for key in keys},
    ]

    def make_body(items, totals=None):
        if feed == "summary":
            return {"Global": totals, "Countries": items}
        return {"data": items} if feed == "timeline" else items

    valid_json = json.dumps(
        make_body(records[:5], {"TotalConfirmed": 9, "TotalDeaths": "n/a"})
    )
    documents = [
        *(
            make_body(malformed_records + records + malformed_records, {}),
            make_body([], [1]),
            make_body(malformed_records),
            make_body(records[2], 5),
        ),
        *(
            make_body(None, {"NewConfirmed": 1}),
            [make_body(records[:3])],
            {"message": "busy"},
            None,
            5,
        ),
        make_body([{"TotalConfirmed": 2**63 - 1}] * 2, {"TotalConfirmed": 1}),
    ]
    return [
        *(json.dumps(document, indent=1) for document in documents),
        *(
            None,
            "",
            " \r\n\t",
            valid_json,
            valid_json,
            valid_json[:-1],
            valid_json + " x",
            valid_json + valid_json,
            valid_json + "]",
        ),
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    non_null_times = TIMES[:-1]
    statuses = [
        {
            "status_id": 2**53 + index * 2**46,
            "created_at": time,
            "text": "cut covid19" if is_extended else text,
            "extended_tweet": {"full_text": text} if is_extended else None,
            "author_id": author_id,
            "author": author,
            "source": source,
            "lang": lang,
        }
        for index, (
            (text, is_extended, lang),
            time,
            author_id,
            author,
            source,
        ) in enumerate(
            zip(
                product(TEXTS, [False, True], ["en", "en", "EN", None]),
                cycle([*TIMES, TIMES[0]]),
                cycle([1, 2, None]),
                cycle([*[{"screen_name": "ann"}] * 8, {"screen_name": ""}, {}, None]),
                cycle(["web", "", None, 'The "App"', " web "]),
            )
        )
    ]
    archive = [
        {
            "tweet_id": 2**53 + (index - 3) * 2**49,
            "tweet": text,
            "matched_keywords": keywords,
            "created_at": time,
        }
        for index, (text, time, keywords) in enumerate(
            zip(TEXTS, cycle(TIMES), cycle(["", None]))
        )
    ]
    posts = [
        {"post_id": index // 2, "polarity": polarity, "text": text}
        for index, (text, polarity) in enumerate(
            zip(TEXTS * 6, cycle([0, 4, 4, 2, 0, None, 4]))
        )
    ]
    predictions = [
        {
            "post_id": n % 40,
            "candidate": n % 4,
            "fold": n % 3,
            **dict(zip(columns, row)),
        }
        for columns in [("label", "score", "prediction")]
        for n, row in enumerate(
            product(
                [0.0, 1.0, 1.0, 2.0, NAN, None],
                [0.0, -0.0, 0.5, 0.5 + 1e-16, 1.0, -3.0, NAN, INFINITY, None],
                [0.0, 1.0, 2.0, NAN, None],
            )
        )
    ]
    single_class_row = {
        "post_id": 1,
        "candidate": 9,
        "fold": 1,
        "label": 1.0,
        "score": 0.5,
    }
    fetches = list(product([3, 1, 2], non_null_times[:2]))
    arrival_gaps = cycle(
        timedelta(seconds=s) for s in (0, 1000.999999, 1001, 5, 1001.5, 86400 * 45)
    )
    arrival_times = [datetime(2020, 3, 8, 1, 40)]
    for _, gap in zip(PAYLOADS, arrival_gaps):
        arrival_times.append(arrival_times[-1] + gap)

    def make_lookup_rows(key_column: str) -> list[dict]:
        pairs = [
            ("Avon", "NA"),
            ("Avon", "007"),
            ("Brook", None),
            ("", ""),
            (None, "XX"),
        ]
        pairs += [(None, None), ("Émil", " E"), ("Émil", " E"), (NAMES[-1], "null")]
        return [{key_column: name, "code": code} for name, code in pairs]

    return {
        "statuses": statuses + statuses[50:90],
        "status_lines": [
            {"line_id": index, "received_at": time, "payload": payload}
            for index, (payload, time) in enumerate(
                zip(PAYLOADS, reversed(arrival_times))
            )
        ],
        "tweet_archive": archive + archive[5:12],
        "training_posts": posts + posts[:30],
        "training_lines": [
            {"line_id": n, "payload": p} for n, p in enumerate(TRAINING_LINES * 2)
        ],
        "prediction_log": [
            *predictions,
            *predictions[:70],
            single_class_row | {"prediction": 0.0},
        ],
        "feed_documents": [
            {
                "fetch_id": index,
                "feed": feed,
                "fetched_at": non_null_times[index % 2],
                "body": body,
            }
            for index, (feed, body) in enumerate(
                (feed, body)
                for feed in ("summary", "timeline", "states", "other")
                for body in _make_feed_bodies(feed)
            )
        ],
        "case_timeline": [
            {
                "fetch_id": fetch_id,
                "fetched_at": time,
                "country_code": code,
                "report_date": date,
                "cases": cases,
                "recovered": recovered,
            }
            for (code, date, (fetch_id, time)), cases, recovered in zip(
                product(["NA", "na", "", None], DATES, fetches + fetches[:1]),
                cycle(COUNTS),
                cycle(COUNTS[1:]),
            )
        ],
        "state_reports": [
            {
                "fetch_id": fetch_id,
                "fetched_at": time,
                "province": name,
                "report_date": date,
                "confirmed": confirmed,
                "deaths": deaths,
            }
            for (name, date, (fetch_id, time)), confirmed, deaths in zip(
                product(NAMES, [*DATES, "2020-04-02T09:00:00Z"], fetches * 2),
                cycle([5, None, -1, 2**40, 5]),
                cycle([None, 1, 2, 3, 4, 5, 6]),
            )
        ],
        "country_codes": make_lookup_rows("country"),
        "state_codes": make_lookup_rows("state"),
        "stop_words": [{"word": word} for word in ("the", "of", "it's", "or")],
    }
