"""Unoptimized reference decoders and loaders over lists of dicts, used to verify Spark output."""

import csv
import html
import io
import json
import math
import re
from contextlib import suppress
from datetime import UTC, date, datetime, timedelta
from email.utils import parsedate_to_datetime
from itertools import groupby
from operator import itemgetter
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq

from civicspark import schemas
from civicspark.operators import headlines

TYPE_PARSERS = {
    schemas.LONG: (r"[+-]?\d{1,18}", int),
    schemas.DOUBLE: (r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float),
    schemas.TIMESTAMP: (
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?",
        datetime.fromisoformat,
    ),
    schemas.TEXT: (r"(?s).*", str),
}


def try_cast(value, data_type):
    if value is None:
        return None
    text = value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    pattern, convert = TYPE_PARSERS[data_type]
    try:
        converted = convert(text) if re.fullmatch(pattern, text, re.ASCII) else None
    except ValueError:
        return None
    return None if converted in (math.inf, -math.inf) else converted


def try_parse_json(body, expected_type):
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def parse_page_records(page):
    records = try_parse_json(page["body"], list)
    return (
        records
        if records is not None and all(isinstance(r, dict) for r in records)
        else None
    )


def decode_page_rows(pages, schema, event_time_col):
    rows = []
    for page in pages:
        metadata = {
            k: page[k] for k in ("page_id", "fetched_at", "source_dataset") if k in page
        }
        for record_no, record in enumerate(parse_page_records(page) or []):
            row = {
                field.name: try_cast(record.get(field.name), field.dataType)
                for field in schema
            }
            event_ts = row[event_time_col]
            if (
                event_ts
                and page["window_start"] <= event_ts.date() < page["window_end"]
            ):
                rows.append(row | metadata | {"record_no": record_no})
    return rows


def get_nested(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def parse_epoch_seconds(value):
    seconds = try_cast(value, schemas.LONG)
    try:
        return (
            None
            if seconds is None
            else datetime(1970, 1, 1) + timedelta(seconds=seconds)
        )
    except OverflowError:
        return None


def decode_alert_rows(feeds):
    rows = []
    for feed in feeds:
        payload = try_parse_json(feed["body"], dict)
        metadata = {name: feed[name] for name in ("feed_id", "snapshot_ts", "mode")}
        metadata["feed_timestamp"] = parse_epoch_seconds(
            get_nested(payload, "header", "timestamp")
        )
        for entity in get_nested(payload, "entity") or []:
            for period in get_nested(entity, "alert", "active_period") or [None]:
                period_fields = {
                    f"active_{bound}_ts": parse_epoch_seconds(get_nested(period, bound))
                    for bound in ("start", "end")
                }
                rows.append(metadata | _extract_alert_fields(entity) | period_fields)
    return rows


def _extract_alert_fields(entity):
    extension = get_nested(entity, "alert", "transit_realtime.mercury_alert")
    informed_entities = get_nested(entity, "alert", "informed_entity") or []
    translations = get_nested(entity, "alert", "header_text", "translation") or [None]
    english_first = sorted(
        translations,
        key=lambda translation: get_nested(translation, "language") != "en",
    )
    fields = {
        "alert_id": try_cast(get_nested(entity, "id"), schemas.TEXT) or "",
        "alert_type": get_nested(extension, "alert_type") or "Service Alert",
        "header_text": html.unescape(
            get_nested(english_first[0], "text") or ""
        ).strip(),
        "informed_entity_count": len(informed_entities),
    }
    for name in ("route_id", "agency_id"):
        fields[f"{name}s"] = ",".join(
            sorted(
                {get_nested(selector, name) for selector in informed_entities}
                - {None, ""}
            )
        )
    for name in ("created_at", "updated_at"):
        fields[f"{name}_ts"] = parse_epoch_seconds(get_nested(extension, name))
    return fields


def apply_alert_snapshots(stored, feeds):
    """Overwrite each day's rows in snapshot order, skipping snapshots with a malformed feed."""
    get_snapshot_ts = itemgetter("snapshot_ts")
    for snapshot_ts, group in groupby(
        sorted(feeds, key=get_snapshot_ts), get_snapshot_ts
    ):
        snapshot_feeds = list(group)
        if all(
            try_parse_json(feed["body"], dict) is not None for feed in snapshot_feeds
        ):
            stored = [
                row
                for row in stored
                if get_snapshot_ts(row).date() != snapshot_ts.date()
            ]
            stored += decode_alert_rows(snapshot_feeds)
    return [
        {name: row.get(name) for name in schemas.RAW_ALERTS.names} for row in stored
    ]


def get_latest_snapshots(feeds):
    valid_feeds = [
        feed for feed in feeds if try_parse_json(feed["body"], dict) is not None
    ]
    rows = apply_alert_snapshots([], valid_feeds)
    return [row | {"snapshot_date": row["snapshot_ts"].date()} for row in rows]


def decode_building_rows(files):
    rows = []
    for file in files:
        for record in csv.DictReader(io.StringIO(file["body"] or "", newline="")):
            normalized = {
                name.lower(): text or None for name, text in record.items() if name
            }
            rows.append(
                {
                    f.name: try_cast(normalized.get(f.name), f.dataType)
                    for f in schemas.BUILDINGS
                }
            )
    return rows


def decode_export_rows(exports):
    def coerce_value(value, data_type):
        if isinstance(value, date):
            timestamp = datetime.fromisoformat(value.isoformat())
            return (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
        if value is None or isinstance(value, str) or data_type == schemas.TEXT:
            return try_cast(value, data_type)
        return (
            try_cast(TYPE_PARSERS[data_type][1](value), data_type)
            if math.isfinite(value)
            else None
        )

    rows, schema = [], schemas.RAW_REQUESTS
    for export in exports:
        with suppress(pa.ArrowInvalid, OSError):
            for record in pq.read_table(io.BytesIO(export["body"])).to_pylist():
                normalized = {name.lower(): value for name, value in record.items()}
                rows.append(
                    {
                        f.name: coerce_value(normalized.get(f.name), f.dataType)
                        for f in schema
                    }
                )
    return rows


def parse_feed_items(poll, feed):
    try:
        root = ElementTree.fromstring(poll.get(f"{feed}_xml") or "")
    except ElementTree.ParseError:
        return []
    decode = html.unescape if feed == "primary" else str
    for element in root.iterfind(".//*"):
        element.tag = element.tag.removeprefix(root.tag.removesuffix("rss"))
    return [
        {
            "poll_id": poll["poll_id"],
            "feed": feed,
            "item_no": item_no,
            "title": " ".join(decode(item.findtext("title", "")).split()),
            "description": " ".join(item.findtext("description", "").split()),
            "url": item.findtext("link"),
            "published_at": to_iso_timestamp(item.findtext("pubDate")),
        }
        for item_no, item in enumerate(root.iterfind(".//item"), start=1)
    ]


def to_iso_timestamp(text):
    try:
        timestamp = parsedate_to_datetime(text)
    except ValueError:
        return text or None
    return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).isoformat()


def assign_borough(item, text):
    terms = headlines.BOROUGH_TERMS
    matches = [
        borough for borough in terms for term in terms[borough] if term in text.lower()
    ]
    return item | {"borough": [*matches, "NYC"][0]}


def filter_relevant_items(items):
    texts = [f"{item['title']} {item['description']}".lower() for item in items]
    term_lists = headlines.PLACE_TERMS, headlines.SAFETY_TERMS
    return [
        assign_borough(item, text)
        for item, text in zip(items, texts)
        if item["title"]
        and all(re.search("|".join(terms), text) for terms in term_lists)
    ]


def digest(poll, limit=12):
    primary_items = parse_feed_items(poll, "primary")[: 4 * limit]
    candidates = [
        assign_borough(item, item["title"])
        for item in primary_items
        if item["title"][11:]
    ][: 2 * limit]
    if len(candidates) < 3:
        candidates += filter_relevant_items(
            parse_feed_items(poll, "secondary")[: 2 * limit]
        )[:limit]
    dedup_keys = [item["title"].lower() for item in candidates]
    selected = [
        item
        for idx, item in enumerate(candidates)
        if dedup_keys.index(dedup_keys[idx]) == idx
    ][:limit]
    common_fields = {
        "poll_id": poll["poll_id"],
        "digest_source": "+".join(sorted({item["feed"] for item in candidates}))
        or "static-fallback",
        "ticker_text": " \N{MIDDLE DOT} ".join(
            "LATEST: " + item["title"] for item in selected
        )
        or None,
    }
    slots = dict(enumerate(selected, start=1)) or {0: {"borough": "NYC"}}
    columns = ("title", "url", "published_at", "borough")
    return [
        common_fields | {"slot": slot} | {c: item.get(c) for c in columns}
        for slot, item in slots.items()
    ]
