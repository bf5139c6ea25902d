"""Row-by-row reference implementation of the jobs in plain Python, used as a test oracle."""

import re
from collections import Counter, defaultdict, namedtuple
from datetime import UTC, date, datetime
from functools import cache

from tests import page_model
from tests.support import Metric, read_rows

Observed = namedtuple("Observed", "page fields error is_blocked")


def key(row):
    return (
        None if None in (row.app_id, row.scrape_date) else (row.app_id, row.scrape_date)
    )


def recency(row):
    return [(value is not None, value) for value in (row.scraped_at, *row[1:6])]


def group_rows(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def latest_by_key(rows):
    return {
        row_key: max(group, key=recency)
        for row_key, group in group_rows(rows, key).items()
        if row_key
    }


def merge(target, batch, only_if_newer=False):
    """Merge one batch and return (table, inserted count, updated count), or None if rejected."""
    target_key_counts = Counter(filter(None, map(key, target)))
    batch_by_key = group_rows(batch, key)
    if any(len(batch_by_key.get(row_key, ())) > 1 for row_key in target_key_counts):
        return None
    table = [
        batch_by_key[key(row)][0] if key(row) and key(row) in batch_by_key else row
        for row in target
    ]
    if only_if_newer:
        table = [max(pair, key=recency) for pair in zip(table, target)]
    inserts = [row for row in batch if key(row) not in target_key_counts]
    return (
        table + inserts,
        len(inserts),
        sum(target_key_counts[row_key] for row_key in batch_by_key),
    )


def upsert_latest(target, rows, only_if_newer=False):
    return merge(target, list(latest_by_key(rows).values()), only_if_newer)[0]


def merge_sequentially(target, staged):
    """Merge batches in id order and return the final table and each batch's outcome.

    The first field of each staged row is its batch id.
    """
    outcomes = []
    for batch_id, rows in sorted(group_rows(staged, lambda row: row[0]).items()):
        merged = merge(target, [Metric(*row[1:]) for row in rows])
        target, inserted, updated = merged or (target, 0, 0)
        outcome = "merged" if merged else "refused"
        outcomes.append(
            (batch_id, outcome, len(rows), inserted, updated, inserted + updated)
        )
    return target, outcomes


def observe(page):
    error_checks = {
        "missing_id": page.app_id is None,
        "http_status": page.status != 200,
        "empty_html": not page.html,
        "missing_time": page.fetched_at is None,
    }
    error = next((name for name, applies in error_checks.items() if applies), None)
    fields = page_model.fields(page.html)
    bot_check_match = re.search(
        "cloudflare|checking your browser", (page.html or "").lower()
    )
    is_blocked = bool(
        not error and bot_check_match and fields == ("N/A", None, None, None, None)
    )
    return Observed(page, fields, error, is_blocked)


def failure(observed):
    return "blocked" if observed.is_blocked else observed.error


@cache
def observations(folder):
    return [observe(page) for page in read_rows(folder, "page_snapshots")]


def pages_to_metrics(observed_pages):
    return [
        Metric(
            page.app_id,
            fields[0] or None,
            *fields[1:],
            page.fetched_at,
            page.fetched_at.date()
        )
        for page, fields, error, _ in observed_pages
        if not error
    ]


def _parse_csv_records(content):
    """Parse CSV character by character, yielding each record's fields or None on bad quoting."""
    fields = []
    text = ""
    state = "start"
    is_valid = True
    pos = 0
    while pos <= len(content):
        char = content[pos : pos + 1]
        if state == "quoted" and char:
            if content.startswith('""', pos):
                text, pos = text + '"', pos + 1
            elif char == '"':
                state = "closed"
            else:
                text += char
        elif char == ",":
            fields, text, state = [*fields, text], "", "start"
        elif char in ("", "\n"):
            if fields or state != "start":
                yield [*fields, text] if is_valid and state != "quoted" else None
            fields = []
            text = ""
            state = "start"
            is_valid = True
        elif char == '"' and state == "start":
            state = "quoted"
        elif not content.startswith("\r\n", pos):
            is_valid = is_valid and char != '"' and state != "closed"
            text, state = text + char, "bare"
        pos += 1


def _parse_integer(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
        raise ValueError(text)
    return int(text)


def _parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?", text
    ):
        raise ValueError(text)
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_date(text):
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        raise ValueError(text)
    return date.fromisoformat(text)


def load_csv(content):
    """Parse a staging file into metric rows, or return None if the file is rejected."""
    parsers = (
        _parse_integer,
        str,
        _parse_integer,
        _parse_integer,
        _parse_integer,
        _parse_integer,
        _parse_timestamp,
        _parse_date,
    )
    records = list(_parse_csv_records(content or ""))[1:]
    if any(fields is None or len(fields) != len(parsers) for fields in records):
        return None
    try:
        return [
            Metric(
                *(parse(text) if text else None for parse, text in zip(parsers, fields))
            )
            for fields in records
        ]
    except ValueError:
        return None
