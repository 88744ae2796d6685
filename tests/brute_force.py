"""Pure-Python reference implementations that process one request or one batch at a time."""

import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

from botsieve.rule import Rule
from tests.support import Hit


def parse_by_position(text: str) -> tuple | None:
    pairs = [
        token.partition(":")
        for token in re.sub('[{}" ]', "", text).rstrip(",").split(",")
    ]
    if len(pairs) < 4 or not all(colon for _, colon, _ in pairs):
        return None
    time, event_type, ip, url = (value for _, _, value in pairs[:4])
    return (
        (ip, int(time), event_type, url) if re.fullmatch("[0-9]{1,10}", time) else None
    )


def parse_by_name(text: str) -> tuple | str:
    """Parse a JSON record into a request tuple, or return the rejection reason."""
    try:
        record, _ = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode(
            text.lstrip(" \t\r\n")
        )
    except ValueError:
        return "not_json"
    if not isinstance(record, dict):
        return "not_json"
    ip, time, event_type, url = values = [
        record.get(name) for name in ("ip", "eventTime", "eventType", "url")
    ]
    if None in values:
        return "missing_field"
    return (
        (ip, int(time), event_type, url)
        if re.fullmatch("[0-9]{1,10}", str(time))
        else "bad_time"
    )


def filter_valid_requests(traffic: Sequence[Hit]) -> list[Hit]:
    return [
        hit
        for hit in traffic
        if hit.ip is not None and hit.time is not None and 0 <= hit.time < 10**10
    ]


def breaches_threshold(count: int, rule: Rule) -> bool:
    return count >= rule.threshold if rule.inclusive else count > rule.threshold


def flags_by_event_time(traffic: Sequence[Hit], rule: Rule) -> list[bool]:
    counts = Counter((hit.ip, hit.time) for hit in traffic)
    breaches = [
        (ip, time)
        for ip, time in counts
        if breaches_threshold(
            sum(counts[ip, t] for t in range(time - time % rule.window_s, time + 1)),
            rule,
        )
    ]
    return [
        any(
            ip == hit.ip and time <= hit.time < time + rule.ttl_s
            for ip, time in breaches
        )
        for hit in traffic
    ]


def group_into_batches(
    traffic: Sequence[Hit], rule: Rule
) -> Iterator[tuple[int, list[Hit]]]:
    sorted_hits = sorted(traffic, key=lambda hit: hit.arrival)
    for batch_start, batch in groupby(
        sorted_hits, lambda hit: int(hit.arrival) // rule.batch_s * rule.batch_s
    ):
        yield batch_start, list(batch)


def marks_of_stateful_detector(traffic: Sequence[Hit], rule: Rule) -> Iterator[tuple]:
    counts = Counter()
    blocked_until = Counter()
    watermark = -1
    for now, batch in group_into_batches(traffic, rule):
        for hit in batch:
            window = hit.time // rule.window_s
            if (window + 1) * rule.window_s > watermark:
                counts[hit.ip, window] += 1
                if breaches_threshold(counts[hit.ip, window], rule):
                    blocked_until[hit.ip] = now + rule.ttl_s
        watermark = max(watermark, *(hit.time - rule.watermark_s for hit in batch))
        yield from ((hit.ip, hit.time, now < blocked_until[hit.ip]) for hit in batch)


def marks_of_per_batch_detector(traffic: Sequence[Hit], rule: Rule) -> Iterator[tuple]:
    blocked_ips, expires_at = set(), 0
    for now, batch in group_into_batches(traffic, rule):
        if now >= expires_at:
            blocked_ips = set()
        window_origin = min(hit.time for hit in batch)
        counts = Counter(
            (hit.ip, (hit.time - window_origin) // rule.window_s) for hit in batch
        )
        if bots := {
            ip for (ip, _), count in counts.items() if breaches_threshold(count, rule)
        }:
            blocked_ips, expires_at = blocked_ips | bots, now + rule.ttl_s
        yield from ((hit.ip, hit.time, hit.ip in blocked_ips) for hit in batch)


def area_under_roc(labeled_scores: Sequence[tuple[str, float]]) -> float:
    bots = [score for label, score in labeled_scores if label == "bot"]
    humans = [score for label, score in labeled_scores if label == "human"]
    assert min(len(bots), len(humans)) >= 30
    return sum(
        (bot > human) + (bot == human) / 2 for bot in bots for human in humans
    ) / (len(bots) * len(humans))
