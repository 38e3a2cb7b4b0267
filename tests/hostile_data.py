"""Small edge-case tables that still conform to their schemas. All values, including corrupt ones, are synthetic."""

import csv
import io
import random
import re
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from feedgate.orders import CURRENCIES, FIELDS, STATUSES

TEXT = pa.string()
LONG = pa.int64()
REAL = pa.float64()
TIME = pa.timestamp("us")
RAW_SCHEMA = dict.fromkeys(FIELDS, TEXT)
LANDED_SCHEMA = {
    "row_id": LONG,
    "batch_id": LONG,
    "sender": TEXT,
    "received_at": TIME,
    **RAW_SCHEMA,
}
SCHEMAS = {
    "order_feed": LANDED_SCHEMA,
    "order_redeliveries": LANDED_SCHEMA,
    "feed_files": {
        "file_id": LONG,
        "file_name": TEXT,
        "delivered_at": TIME,
        "csv_text": TEXT,
    },
    "snapshot_baseline": {**RAW_SCHEMA, "note": TEXT},
    "snapshot_current": {"channel": TEXT, **dict.fromkeys(reversed(FIELDS), TEXT)},
    "order_fixes": {
        "fix_id": LONG,
        "row_id": LONG,
        "column_name": TEXT,
        "new_value": TEXT,
        "fixed_at": TIME,
    },
    "row_audits": {"row_id": LONG, "is_wrong": pa.bool_()},
    "customer_accounts": {
        "customer_id": TEXT,
        "opened_on": pa.date32(),
        "merged_into": TEXT,
    },
    "quality_rules": {
        "rule_id": LONG,
        **dict.fromkeys(["suite", "rule_name", "column_name", "kind"], TEXT),
        "allowed": pa.list_(TEXT),
        "max_fail_share": REAL,
        "severity": TEXT,
    },
    "events": {
        "event_id": LONG,
        "ts": TIME,
        "user_id": LONG,
        "event_type": TEXT,
        "value": REAL,
        "props": TEXT,
    },
    "customer": {"c_custkey": LONG, "c_acctbal": REAL},
    "orders": {"o_orderkey": LONG, "o_custkey": LONG, "o_totalprice": REAL},
    "lineitem": {
        **dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey"], LONG),
        "l_linenumber": pa.int32(),
        **dict.fromkeys(["l_quantity", "l_extendedprice", "l_discount", "l_tax"], REAL),
        "l_returnflag": TEXT,
    },
}

NAN, INF = float("nan"), float("inf")
BLANKS = [None, None, None, "", " ", "\t", "\xa0", "　\x1f"]
LINE_ENDINGS = ["\n", "\n", "\r\n", "\r", "\n\n", "\n \t\n"]
NUMERIC_EDGE_CASES = "NaN|-nan|inf|-Infinity|-0.0|0|-1.5|1e2|10d|2.5F|1_0|1__0|0x1p3|1,5|$4|.5|5.|.| 7\n|\xa07|0.125|3e12"
DIRTY_VALUES = {
    "order_id": " O-1|o-1|O-1\t|\xa0O-2|O-3  |a,b",
    "customer_id": 'NULL| C-1 |c-1|#C-9|say "hi"|back\\slash|' + "error " * 2_000,
    "order_date": "2025|2025-3|2025-3-9|2025-03-09T10:00|\t2025-03-08 x|2025-02-30|0000-01-01|12025-01-01|+2025-01-01|"
    "2025/03/01|2025-03 x|0025-03-01|9999-12-31|1582-10-10|tbd",
    "status": " Placed |SHIPPED|placed\t|palced|shiped|returnedd|in transit|Annulé|発送済み|pl😀ced|cancel\nled|～|😀",
    "quantity": "0|-2|2.7|.5|-.5|3.|4.00|+3| 2\t|1e2|2147483647|2147483648|３|two|1,200|.",
    "unit_price": NUMERIC_EDGE_CASES,
    "amount": NUMERIC_EDGE_CASES,
    "currency": "usd| Eur |GPB|US|EUD|EURO|€|USD\t|SEK",
}
# Arrival times cluster around the jobs' cutoffs and in an hour that daylight saving skips in some time zones.
BASE_TIMESTAMPS = [
    datetime(2025, *parts)
    for parts in [
        (2, 3),
        (2, 24),
        (3, 9, 2),
        (3, 10),
        (3, 17),
        (3, 24),
        (3, 31),
        (4, 6),
    ]
]
TIME_OFFSETS = [
    timedelta(minutes=minutes)
    for minutes in (0, 0, -10, 10, 20, 30, 60, 90, 360, 1440, 4320)
]


def write(data_dir, rows_by_table):
    """Write every table in SCHEMAS as Parquet; tables missing from rows_by_table are written empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(columns))
        # Min/max statistics ignore NaN, so omit them to keep predicate pushdown from skipping NaN rows.
        pq.write_table(table, data_dir / f"{name}.parquet", write_statistics=False)
    return str(data_dir)


def tables(seed, size=900):
    rng = random.Random(seed)
    feed = _generate_landed_rows(rng, range(size), batches=[1, 1, 1, 2, 3, 4, -5])
    valid_fields = dict(
        zip(
            FIELDS,
            ["O-solo", "C-1", "2025-03-01", "placed", "1", "2.00", None, "USD"],
            strict=True,
        )
    )
    feed.append({**feed[0], **valid_fields, "row_id": size, "batch_id": 2**40})
    feed.append(
        {
            **feed[0],
            **dict.fromkeys(FIELDS),
            "row_id": size + 1,
            "batch_id": 0,
            "sender": "rare",
        }
    )
    for row in feed[:40]:
        values = [row[name] for name in FIELDS]
        del values[row["row_id"] % len(FIELDS)]
        row.update(zip(FIELDS, [*values, None], strict=True))
    baseline = [
        {**_generate_fields(rng), "note": rng.choice([None, "", 'a "b"\r\nc,', "\\"])}
        for _ in range(size // 3)
    ]
    current = [
        *baseline[40:],
        *baseline[:10],
        *baseline[:10],
        *[_generate_fields(rng) for _ in range(60)],
    ]
    return {
        "order_feed": feed,
        "order_redeliveries": [
            *_generate_landed_rows(rng, range(size + 2, size + 60), batches=[2, 99]),
            {**feed[-1], "row_id": -1, "batch_id": 3},
            {**feed[-2], "row_id": -2, "batch_id": 4},
        ],
        "feed_files": _files(rng),
        "snapshot_baseline": baseline,
        "snapshot_current": [
            {**row, "channel": rng.choice(["web", " ", None])} for row in current
        ],
        "order_fixes": [
            _generate_correction(rng, fix_id, rng.choice(feed[: size // 4]))
            for fix_id in range(size)
        ],
        "row_audits": [
            {"row_id": n, "is_wrong": rng.choice([True, False, None])}
            for n in range(0, size + 9, 2)
        ],
        "customer_accounts": _generate_accounts(rng),
        "quality_rules": [
            _generate_rule(rng, rule_id) for rule_id in rng.sample(range(100), 45)
        ],
        **_generate_other_tables(rng),
    }


def _generate_fields(rng, reference_time=BASE_TIMESTAMPS[3], corruption_rate=0.12):
    quantity = rng.choice([1, 1, 3])
    price = rng.choice([10.0, 10.0, 10.0, 1.005, round(rng.uniform(1, 99), 4)])
    row = {
        "order_id": rng.choice(
            ["O-hot", f"O-{rng.randrange(40)}", f"O-{rng.randrange(400)}"]
        ),
        "customer_id": rng.choice(["C-1", "C-1", f"C-{rng.randrange(70)}"]),
        "order_date": str(
            reference_time.date()
            - timedelta(days=rng.choice([0, 0, 0, 1, 3, 4, 20, -1]))
        ),
        "status": rng.choice(["placed", "placed", *STATUSES]),
        "quantity": str(quantity),
        "unit_price": str(price),
        "amount": rng.choice([None, f"{quantity * price:.4f}"]),
        "currency": rng.choice(["USD", "USD", *CURRENCIES]),
    }
    dirty_fields = {
        name: rng.choice(BLANKS + DIRTY_VALUES[name].split("|"))
        for name in FIELDS
        if rng.random() < corruption_rate
    }
    return row | dirty_fields


def _generate_landed_rows(rng, row_ids, batches):
    rows = []
    for row_id in rng.sample(row_ids, len(row_ids)):
        received_at = (
            rng.choice(BASE_TIMESTAMPS)
            + rng.choice(TIME_OFFSETS)
            + timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        )
        row = {
            "sender": rng.choice(["web", "web", "Zoë", ""]),
            "received_at": received_at,
            **_generate_fields(rng, received_at),
        }
        if rows and rng.random() < 0.1:
            row = rng.choice(rows)
        rows.append({**row, "row_id": row_id, "batch_id": rng.choice(batches)})
    return rows


def _files(rng):
    headers = [
        *[FIELDS] * 4,
        FIELDS[::-1],
        FIELDS[:-2],
        (*FIELDS, "channel", "note"),
        (*FIELDS, "", "status", "extra", "extra"),
        (" Order_ID", *FIELDS[1:], "file_id", "a.b`c", "x,y"),
    ]
    csv_texts = [
        "",
        "\n\r\n",
        ",".join(FIELDS),
        "only,a,header\n",
        " \n" + ",".join(FIELDS) + "\nO-1\n",
    ]
    for header in headers:
        file_buffer = io.StringIO(rng.choice(["", "\n"]), newline="")
        file_buffer.read()
        for record in [header, *[_record(rng, header) for _ in range(40)], header]:
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            line_buffer = io.StringIO(newline="")
            csv.writer(line_buffer, quoting=quoting).writerow(record)
            file_buffer.write(
                line_buffer.getvalue().removesuffix("\r\n") + rng.choice(LINE_ENDINGS)
            )
        csv_texts.append(file_buffer.getvalue().rstrip(rng.choice(["", "\r\n"])))
    return [
        {
            "file_id": 7 * n - 8,
            "file_name": "same.csv",
            "delivered_at": rng.choice(BASE_TIMESTAMPS),
            "csv_text": text,
        }
        for n, text in enumerate([*csv_texts, csv_texts[6]])
    ]


def _record(rng, header):
    row = {
        name: re.sub(r'["\\\n]', "", value or "")
        for name, value in _generate_fields(rng).items()
    }
    row["note"] = rng.choice(["", "a, b", "two\nlines", "three\r\n\r\nlines"])
    values = [row.get(name, rng.choice(["", "x"])) for name in header]
    return rng.choice([values] * 8 + [values[:3], [*values, ""]])


def _generate_correction(rng, fix_id, row):
    column = rng.choice([*FIELDS, "Status", "discount"])
    delay = rng.choice([timedelta(0), timedelta(hours=72), *TIME_OFFSETS]) + timedelta(
        microseconds=rng.choice([0, 1, -1])
    )
    return {
        "fix_id": fix_id,
        "row_id": rng.choice([row["row_id"]] * 9 + [-77]),
        "column_name": column,
        "new_value": _generate_fields(rng).get(column),
        "fixed_at": row["received_at"] + delay,
    }


def _generate_accounts(rng):
    merge_targets = {
        f"C-{n}": rng.choice([None, None, f"C-{rng.randrange(64)}"]) for n in range(60)
    }
    merge_targets |= {f"chain-{n}": f"chain-{n - 1}" if n else None for n in range(70)}
    merge_targets |= {f"lost-{n}": f"lost-{n + 1}" for n in range(9)}
    merge_targets |= {f"ring-{n}": f"ring-{(n + 1) % 3}" for n in range(6)}
    merge_targets |= {"self": "self", "": " C-1", " C-1": None}
    open_dates = [None, date(2020, 1, 1), date(2025, 3, 10)]
    return [
        {"customer_id": key, "opened_on": rng.choice(open_dates), "merged_into": target}
        for key, target in merge_targets.items()
    ]


def _generate_rule(rng, rule_id):
    return {
        "rule_id": rule_id,
        "suite": rng.choice(["finance", "Finance", "other"]),
        "rule_name": rng.choice(["repeated", "a,b", "", f"rule {rule_id}"]),
        "column_name": rng.choice([*FIELDS, "status", "amount", "sender", "Amount"]),
        "kind": rng.choice(
            ["not_null", "not_null", "positive", "non_negative", "in_set", "matches"]
        ),
        "allowed": rng.choice(
            [None, [], [None], *[[*STATUSES, *CURRENCIES, "USD", "", None]] * 5]
        ),
        "max_fail_share": rng.choice([None, NAN, INF, -1.0, 0.0, 0.05, 1.0]),
        "severity": rng.choice(["warn", "warn", "error", "WARN", None]),
    }


def _generate_other_tables(rng):
    def random_number():
        return rng.choice([None, NAN, -1.0, 0.0, 0.125, 2.5, 2.5, 2.5, 2e5])

    def random_key(n):
        return rng.choice([None, 1, 1, rng.randrange(n), rng.randrange(n)])

    timestamps = [
        None,
        datetime(2024, 1, 15, 23, 59),
        datetime(2024, 1, 16),
        datetime(2024, 1, 20),
    ]
    events = [
        {
            "event_id": n,
            "ts": rng.choice(timestamps),
            "user_id": random_key(9),
            "event_type": rng.choice(
                ["view", " view\xa0", "View", f"rare {n % 50}", *BLANKS]
            ),
            "value": rng.choice([None, -1.0, 0.125, 2.5]),
            "props": rng.choice(["{}", " "]),
        }
        for n in range(120)
    ]
    line_items = [
        {
            name: random_number() if dtype == REAL else random_key(4)
            for name, dtype in SCHEMAS["lineitem"].items()
        }
        | {
            "l_orderkey": random_key(70) or 0,
            "l_returnflag": rng.choice(["A", "N", "R", "a", "N ", None]),
        }
        for _ in range(200)
    ]
    return {
        "events": events + events[:9],
        "customer": [{"c_custkey": n, "c_acctbal": random_number()} for n in range(20)],
        "orders": [
            {
                "o_orderkey": n,
                "o_custkey": random_key(25),
                "o_totalprice": random_number(),
            }
            for n in range(60)
        ],
        "lineitem": line_items + line_items[:9],
    }
