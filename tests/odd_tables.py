"""Small test tables covering edge cases. All traffic and malformed records are synthetic."""

import random

from tests.support import (
    MIDNIGHT,
    PAGE,
    Hit,
    format_log,
    as_requests,
    hits,
    to_utc_datetime,
)

EDGE_CASE_IPS = [
    "",
    "-",
    "unknown",
    "10.0.0.1 ",
    "2001:db8::1",
    "2001:DB8::1",
    "10.0.0.1\n",
    "ünï",
    "1.2.3",
    "1.2.3.4567",
]
EDGE_CASE_EVENT_TYPES = [
    "click",
    "click",
    "view",
    "view",
    "Click",
    " click ",
    "clicK",
    "",
    None,
    "aperçu",
]
EDGE_CASE_URLS = [
    PAGE,
    f"{PAGE}?q=1,2",
    f"{PAGE}?span=1,to:2",
    f'{PAGE}#x?{{y}} "z"',
    "HTTP://Shop.Example.NET:8080/café",
    "ftp://files.example.org/",
    "https://",
    "/relative",
    "?",
    "",
    None,
]
MALFORMED_RECORDS = [
    "",
    "  ",
    "{}",
    "writer stalled, trying again",
    '{"eventTime": 17299',
    '{"eventTime": "soon", "eventType": "view", "ip": "10.9.0.1", "url": "u"}',
    '{"eventTime": 1729987200.5, "eventType": "view", "ip": "10.9.0.1", "url": "u"}',
    '{"eventTime": "0000000007", "eventType": "view", "ip": "10.9.0.1", "url": "u"}',
    '{"eventtime": 5, "eventType": "view", "ip": "10.9.0.1", "url": "u"}',
    '{"ip": "10.9.0.1", "url": "u", "eventTime": 5, "eventType": "view"}',
    '  {"eventTime": 5, "eventType": "view", "ip": "10.9.0.1", "url": "u", "agent": {"sizes": [1, 2]}}, ',
]
MULTI_DAY_OFFSET_S = 3 * 86_400


def make_edge_case_traffic(seed: int) -> list[Hit]:
    """Generate requests around midnight and a few days later, sorted by arrival time."""
    rng = random.Random(seed)
    traffic = (
        _burst_traffic()
        + _lockstep_traffic()
        + _slow_visitor_traffic()
        + _clock_skew_traffic()
    )
    for _ in range(400):
        event_s = rng.randrange(-1800, 2400)
        delay_s = rng.choice([0, 0.5, 3, 10, 10.999, 11, 25, 900, -10, -11])
        ip = rng.choice(
            [*EDGE_CASE_IPS, None, "10.1.0.19", "10.1.0.20", "10.1.0.21", "10.2.0.600"]
        )
        traffic += hits(
            1,
            ip,
            event_s,
            event_s + delay_s,
            kind=rng.choice(EDGE_CASE_EVENT_TYPES),
            url=rng.choice(EDGE_CASE_URLS),
        )
    for _ in range(len(traffic) // 2):
        event_s = rng.choice([-1700, -30, 2300]) + rng.randrange(70)
        arrival_s = event_s + rng.choice([0, 1, 2, 8, 14, 30])
        traffic += hits(
            1,
            "203.0.113.9",
            event_s,
            arrival_s,
            kind=rng.choice(EDGE_CASE_EVENT_TYPES),
            url=rng.choice(EDGE_CASE_URLS),
        )
    return sorted(traffic, key=lambda hit: hit.arrival)


def _burst_traffic() -> list[Hit]:
    """Generate bursts at the rate limit, across window and day boundaries, and exactly one TTL apart."""
    traffic = []
    for burst_size in (19, 20, 21):
        ip = f"10.1.0.{burst_size}"
        traffic += (
            hits(burst_size, ip, -297)
            + hits(1, ip, -298)
            + hits(1, ip, 302)
            + hits(1, ip, 303)
        )
        traffic += (
            hits(1, ip, 299)
            + hits(1, ip, 300)
            + hits(burst_size, ip, MULTI_DAY_OFFSET_S, kind=None, url=None)
        )
    for gap_s in (599, 600, 601):
        traffic += hits(21, f"10.2.0.{gap_s}", -600) + hits(
            21, f"10.2.0.{gap_s}", gap_s - 600, kind="view"
        )
    traffic += hits(12, "10.3.0.1", -1) + hits(12, "10.3.0.1", 0)
    traffic += hits(12, "10.3.0.2", -9) + hits(12, "10.3.0.2", 1)
    traffic += (
        hits(15, "2001:db8::7", 41, 41)
        + hits(5, "2001:db8::7", 42, 55)
        + hits(3, "2001:db8::7", 43, 61)
    )
    traffic += (
        hits(15, "10.3.0.3", -1205)
        + hits(9, "10.3.0.3", -1204, 100)
        + hits(1, "10.3.0.3", -700)
    )
    for i in range(12):
        traffic += hits(
            22, f"10.4.0.{i}", 1500, url=EDGE_CASE_URLS[i % len(EDGE_CASE_URLS)]
        )
    return traffic


def _lockstep_traffic() -> list[Hit]:
    """Generate a chain of lockstep IP pairs, plus (URL, time window) groups on either side of the IP count limit."""
    traffic = []
    for pair_index in range(9):
        for visit in range(3):
            for ip in (f"10.5.0.{pair_index}", f"10.5.0.{pair_index + 1}"):
                traffic += hits(
                    1,
                    ip,
                    700 + 20 * visit,
                    url=f"{PAGE}/chain/{pair_index}/{visit % 2}",
                )
    for group_size in (50, 51):
        for visit in range(3):
            for i in range(group_size):
                ip = (
                    f"10.6.{group_size}.{i}"
                    if i < 4
                    else f"10.7{visit}.{group_size}.{i}"
                )
                traffic += hits(
                    1, ip, -620 + 305 * visit, url=f"{PAGE}/crowd/{group_size}"
                )
    return traffic + hits(20, "10.5.0.4", 900, url=None)


def _slow_visitor_traffic() -> list[Hit]:
    """Generate periodic requests spanning midnight, and clicks at the boundaries of a view's attribution window."""
    traffic = [
        hit
        for tick in range(21)
        for hit in hits(1 + tick % 2, "10.8.0.1", -300 + 31 * tick, kind="view")
    ]
    for gap_s in (-1, 0, 600, 601):
        ip = f"10.8.1.{gap_s}"
        traffic += hits(1, ip, 100, 110, kind="view") + hits(
            2, ip, 100 + gap_s, 90 + gap_s
        )
    return traffic


def _clock_skew_traffic() -> list[Hit]:
    invalid_times = [None, -1, 10**10, 1000 * MIDNIGHT, -(2**63), 2**63 - 1]
    traffic = [
        Hit("10.9.0.2", event_time, MIDNIGHT + 5)
        for event_time in [*invalid_times, 0, 946_684_803]
    ]
    clock_ahead_traffic = hits(1, "10.9.0.3", 1950, 1800) + hits(25, "10.9.0.4", 1850)
    return (
        traffic
        + clock_ahead_traffic
        + [Hit("10.9.0.5", 10**10 - 1, MIDNIGHT + MULTI_DAY_OFFSET_S + 50)]
    )


def _topic_messages() -> list[tuple]:
    payloads = [
        (hit.arrival, hit.record().encode()) for hit in make_edge_case_traffic(seed=2)
    ]
    malformed_payloads = [
        None,
        b"\xff\x01lost",
        *(record.encode() for record in MALFORMED_RECORDS),
    ]
    payloads += [
        (MIDNIGHT + 150 * i, payload) for i, payload in enumerate(malformed_payloads)
    ]
    payloads.sort(key=lambda message: message[0])
    return [
        (i % 3, 1000 + i, to_utc_datetime(arrival), payload)
        for i, (arrival, payload) in enumerate(payloads)
    ]


def _log_lines() -> list[tuple]:
    hits_by_window_end: dict[int, list[Hit]] = {}
    for hit in make_edge_case_traffic(seed=3):
        hits_by_window_end.setdefault(int(hit.arrival) // 400 * 400 + 400, []).append(
            hit
        )
    files = {
        f"edge_{end}.json": (end, format_log(traffic).split("\n"))
        for end, traffic in hits_by_window_end.items()
    }
    lines = format_log(
        hits(6, "10.9.1.1", 10) + hits(5, "10.9.1.1", 11, kind="view")
    ).split("\n")
    files |= {
        "original b.json": (MIDNIGHT + 20, lines),
        "original c+d%20.json": (MIDNIGHT + 20, lines),
        "a-later=copy.json": (MIDNIGHT + 900, lines),
        "reordered.json": (
            MIDNIGHT + 20,
            [lines[0], *reversed(lines[1:-1]), lines[-1]],
        ),
        "_cut-off.json": (MIDNIGHT + 30, [*lines[:3], lines[3][:25]]),
        "sans-début.json": (MIDNIGHT + 30, [*lines[1:3], lines[3][:-1] + "]"]),
        "damaged.json": (
            MIDNIGHT + 40,
            [*MALFORMED_RECORDS, "[[a]]", ",", "[", "né,", "[ ]"],
        ),
        "empty-1.json": (MIDNIGHT, ["[]"]),
        "empty-2.json": (MIDNIGHT, ["[]"]),
        "twice-empty-1.json": (MIDNIGHT, ["[]", "[]"]),
        "twice-empty-2.json": (MIDNIGHT, ["[]", "[]"]),
    }
    return [
        (
            file_name,
            line_number * (70_000 if "later" in file_name else 1),
            line,
            to_utc_datetime(landed_at),
        )
        for file_name, (landed_at, file_lines) in files.items()
        for line_number, line in enumerate(file_lines, start=1)
    ]


def _offset_commits() -> list[tuple]:
    commits = [
        ("bots-group", 0, 2500, 100),
        ("bots-group", 0, 1500, 200),
        ("bots-group", 0, 1500, 200),
        ("bots-group", 1, 1700, 700),
        ("bots-group", 1, 1802, 700),
        ("bots-group", 7, 5, 300),
        ("archive-group", 0, 10**12, 5000),
        ("archive-group", 2, 0, 5000),
        ("elsewhere-group", 9, 1, 0),
    ]
    return [
        (group, partition, offset, to_utc_datetime(MIDNIGHT + commit_s))
        for group, partition, offset, commit_s in commits
    ]


def _blocklist_writes() -> list[tuple]:
    rng = random.Random(4)
    windows = [
        "[2024-10-27 00:30:00.0,2024-10-27 00:30:10.0]",
        "[2024-03-31 02:30:00.0,2024-99-99 99:99:99.0]",
        "[2023-02-29 10:00:00.0,2023-03-01 10:00:10.0]",
        "[2024-10-26 25:00:00.0,2024-10-26 21:00:10.0]",
        "[2024-10-26 21:00:00.0,2024-10-26 21:00:10.0]\n",
        "[2024-10-26 21",
        "",
        None,
    ]
    write_times = [
        (f"10.2.0.{gap_s}", write_s)
        for gap_s in (599, 600, 601)
        for write_s in (-600, gap_s - 600)
    ]
    write_times += [
        (ip, rng.choice([-1740, -297, -1, 0, 1, 599, 1200, 1800, 1801, 2400]))
        for ip in 3 * EDGE_CASE_IPS
    ]
    write_times += [
        ("10.1.0.20", -297),
        ("203.0.113.9", -595),
        ("203.0.113.9", 2400),
        ("10.1.0.19", 1800),
    ]
    return [
        (
            ip,
            rng.choice(windows),
            *(rng.choice([None, 20, 21]) for _ in range(3)),
            MIDNIGHT + write_s,
        )
        for ip, write_s in 2 * write_times
    ]


def _bot_set_writes() -> list[tuple]:
    rng = random.Random(5)
    writes = []
    for write_s in (-1700, -1101, -501, -297, 0, 1200, 1799, 1800, 2300, 2400):
        for ip in rng.choices(
            [*EDGE_CASE_IPS[:6], "10.1.0.20", "10.2.0.600", "203.0.113.9"], k=7
        ):
            summary = f"{{ip: {ip}, clickRate: {rng.randrange(30)}, transitionsRate: 007, requestsCount: 21}}"
            malformed_summaries = [
                None,
                summary[:20],
                summary + " ",
                summary.replace("007", "1234567890"),
                "added by hand",
            ]
            writes.append(
                (
                    ip.split(":")[0],
                    rng.choice(5 * [summary] + malformed_summaries),
                    MIDNIGHT + write_s,
                )
            )
    return writes + writes[:9]


def _ip_labels() -> list[tuple]:
    rng = random.Random(6)
    ips = [
        *EDGE_CASE_IPS,
        "never seen",
        "203.0.113.9",
        "10.1.0.19",
        "10.1.0.20",
        *(f"10.4.0.{i}" for i in range(12)),
    ]
    labels = ["bot", "bot", "human", "human", "Bot", None]
    return [
        (
            ip,
            rng.choice(labels),
            to_utc_datetime(MIDNIGHT + rng.choice([0, 86_399, 86_400])),
        )
        for ip in 3 * ips
    ]


def _events() -> list[tuple]:
    rng = random.Random(7)
    timestamps = [
        None,
        *(
            to_utc_datetime(epoch_s)
            for epoch_s in (-0.5, 0, MIDNIGHT - 0.001, MIDNIGHT, MIDNIGHT - 3600)
        ),
    ]
    return [
        (
            rng.choice([None, 1, 2, 3]),
            rng.choice(timestamps),
            rng.choice(EDGE_CASE_EVENT_TYPES),
        )
        for _ in range(120)
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "web_requests": as_requests(make_edge_case_traffic(seed=1)),
        "topic_messages": _topic_messages(),
        "log_lines": _log_lines(),
        "offset_commits": _offset_commits(),
        "blocklist_writes": _blocklist_writes(),
        "bot_set_writes": _bot_set_writes(),
        "ip_labels": _ip_labels(),
        "events": _events(),
    }
