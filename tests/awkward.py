"""A small synthetic export with frequent edge cases and deliberately malformed records.

It covers timestamp ties, timestamps in a DST gap and across week boundaries, a skewed conversation with a
third of the messages, a spam-only year, a missing year, and strings that are hard to parse as CSV or JSON.
"""

import json
import random
from datetime import datetime, timedelta

from mailtally import EXAMPLE_DESK
from mailtally.schemas import ITEM_SCHEMA
from tests.factories import at, make_csv_text, folders

_TEXTS = [
    None,
    "",
    " ",
    "NA",
    " edge ",
    'say "hi", then go',
    '"',
    '""',
    "a\\",
    '\\"',
    "one\r\ntwo\nthree\rfour\r",
    "\r",
    "\n",
    "#hash",
    "tab\there",
    "Données 🙂 \u2028",
    "\ufeffmark",
]
_SUBJECT_PARTS = [
    *[
        "RE:",
        "R",
        "E:",
        ",",
        "[EXT] ",
        "[EXT]: ",
        "Input needed: ",
        "Input needed: ",
        "EUR: ",
        "Rates 🙂 ",
    ],
    *[
        "(#CRM - 7)",
        "(#CRM - 007)",
        "(#A - NA)",
        "(#",
        "- ",
        ")",
        "REQ-",
        "REQ-00000001",
        "🙂é",
    ],
]
_FOLDER_NAMES = [
    *[
        "Rates",
        "Rates",
        "rates",
        "Prices ",
        "FX%2FTrade",
        "～",
        "🙂",
        "Media",
        r"Media\TV",
        "Mediation",
        "Additional",
    ],
    *[
        r"Direct Replies\Rates",
        r"Direct Replies\Media",
        "Spam",
        "old spam",
        "SPAM",
        r"Drafts\Old",
        "Hold%2FReview",
        "",
    ],
]
_ADDRESS_BOOK = [
    ("/o=org/cn=desk", "user", "desk@example.org"),
    ("/o=org/cn=help", "user", "helpdesk@example.org"),
    ("/o=org/cn=ann", "user", "Ann@example.org"),
    ("/o=org/cn=Ann", "user", "Ann@example.org"),
    ("/o=org/cn=bo", "user", "bo@example.org"),
    ("/o=org/cn=zoë", "user", "zoe@example.org"),
    ("/o=org/cn=escmDE01", "user", ""),
    ("/o=org/cn=cy", "user", ""),
    ("/o=org/cn=team", "list", "team@example.org"),
    ("/o=org/cn=old", "list", ""),
    ("/o=org/cn=room", "room", "desk@example.org"),
]
_EXTERNAL_ADDRESSES = [
    "eve@example.net",
    "Eve@Example.NET",
    "eve@example.net ",
    "a@b@uni.example",
    "x@",
    "x@EXAMPLE.ORG",
]
_ADDRESSES = (
    [entry[0] for entry in _ADDRESS_BOOK]
    + _EXTERNAL_ADDRESSES
    + [None, "", "desk@example.org", "/O=ORG/CN=ANN", "/gone"]
)
_CSV_MUTATIONS = [
    (0, "2024/02/30 10:00:00"),
    (0, "2024/2/3 10:00:00"),
    (7, ""),
    (9, "true"),
    (13, "1"),
]
_START_TIMES = [
    "2024-03-31 01:59:30",
    "2024-10-27 02:30",
    "2023-12-29 16:00",
    "2024-01-07 23:59:30",
    "2024-03-29 02:30",
]
_OFFSET_SECONDS = [
    0,
    0,
    1,
    60,
    120,
    121,
    3600,
    86400,
    2 * 86400,
    58 * 3600,
    9 * 86400,
    21 * 86400,
    42 * 86400,
    56 * 86400,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every export table, keyed by table name."""
    rng = random.Random(seed)
    roots = [EXAMPLE_DESK.archive_root(year) for year in (2022, 2023, 2024, 2025)]
    inbox = EXAMPLE_DESK.inbox
    unlisted_root = EXAMPLE_DESK.archive_root(2021)
    listed_paths = [
        inbox,
        rf"{inbox}\Pending",
        rf"{inbox}\Pending\Drafts",
        *roots,
        rf"{roots[0]}\Drafts",
        "top",
    ]
    listed_paths += [
        rf"{roots[2]} old\Rates",
        rf"{roots[2]}5",
        rf"{unlisted_root}\Rates",
    ]
    listed_paths += [
        rf"{root}\{name}"
        for root in roots[1:3]
        for name in dict.fromkeys(_FOLDER_NAMES)
    ]
    paths = [
        *listed_paths,
        unlisted_root,
        rf"{roots[2]}\Rates\Unlisted",
        rf"{roots[3]}\Unlisted",
    ]

    items = [_random_item(rng, message_id, paths) for message_id in range(600)]
    items += [
        rng.choice(items[:20])
        | {"message_id": 600 + n, "folder_path": rng.choice(paths)}
        for n in range(60)
    ]
    changes = [_random_change(rng, change_id, paths) for change_id in range(200)]
    messages = [_random_message(rng) for _ in range(900)]
    loop_row = _random_message(rng) | {"ticket_id": "loop", "full_path": "Rates"}
    for gap in [120] * 9 + [121] + [0, 119, 1] * 4 + [121] + [30] * 8:
        loop_row = loop_row | {
            "sent_at": loop_row["sent_at"] + timedelta(seconds=gap),
            "sender": rng.choice(_ADDRESSES),
        }
        messages.append(loop_row)
    messages += [
        *messages[:40],
        messages[0] | {"archive_year": 2016, "full_path": "Spam"},
    ]

    return {
        "raw_messages": items,
        "mail_folders": folders(*listed_paths),
        "address_book": [
            dict(zip(("address", "kind", "smtp"), entry, strict=True))
            for entry in _ADDRESS_BOOK
        ],
        "item_changes": changes + changes[:20],
        "item_json": [
            {
                "line_id": n,
                "file_name": rng.choice(["a.jsonl", "_b 100%.jsonl"]),
                "line_text": _random_json_line(rng, row),
            }
            for n, row in enumerate(items[:150] + items[:30])
        ],
        "message_log": messages,
        "csv_exports": [
            _random_csv_file(rng, file_index, messages) for file_index in range(24)
        ],
    }


def _random_time(rng: random.Random) -> datetime:
    return at(rng.choice(_START_TIMES)) + timedelta(seconds=rng.choice(_OFFSET_SECONDS))


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.05 else value


def _random_item(rng: random.Random, message_id: int, paths: list[str]) -> dict:
    sent_on = _random_time(rng) + timedelta(microseconds=rng.choice([0, 1, 999_999]))
    bounce_prefix = rng.choice(
        ["Undeliverable:", "Message Recall", "undeliverable:", *[""] * 20]
    )
    return {
        "message_id": message_id,
        "folder_path": rng.choice(paths),
        "item_class": rng.choice([43] * 9 + [46]),
        "sent_on": _maybe_null(rng, sent_on),
        "subject": _maybe_null(
            rng,
            bounce_prefix + "".join(rng.choices(_SUBJECT_PARTS, k=rng.randrange(5))),
        ),
        "body": rng.choice(_TEXTS),
        "sender_address": rng.choice(_ADDRESSES),
        "recipient_addresses": rng.choices(_ADDRESSES, k=rng.choice([0, 1, 1, 2, 5])),
        "to_text": rng.choice([None, "", "Help Desk", "eve@example.net; bo ; x", "NA"]),
        "cc_text": rng.choice(_TEXTS),
        "conversation_id": rng.choice([None, "", "null", "na", "c1", "c2", "c3"]),
        "filed_at": sent_on + timedelta(seconds=rng.choice([-1, 0, 86400, 86401])),
    }


def _random_change(rng: random.Random, change_id: int, paths: list[str]) -> dict:
    message_id = rng.choice([7, rng.randrange(620, 700), rng.randrange(620, 700)])
    kind = rng.choice(["create", "update", "delete", "other"])
    fields = (
        {}
        if kind == "delete"
        else {k: _maybe_null(rng, v) for k, v in _random_item(rng, 0, paths).items()}
    )
    changed_at = at(rng.choice(_START_TIMES))
    return fields | {
        "change_id": change_id,
        "message_id": message_id,
        "change_kind": kind,
        "changed_at": changed_at,
    }


def _random_message(rng: random.Random) -> dict:
    is_hot_key = rng.random() < 1 / 3
    return {
        "sent_at": _random_time(rng),
        "ticket_id": rng.choice(
            [None, "NA", "nan", "7"]
            if is_hot_key
            else [None, "", "007", "7 ", "c1", f"t{rng.randrange(60)}"]
        ),
        "subject": rng.choice(_TEXTS),
        "sender": rng.choice([None, "", "desk@example.org", *_EXTERNAL_ADDRESSES]),
        "recipients": rng.choice([None, "N/A", "eve@example.net", "eve@example.net; "]),
        "body": rng.choice(_TEXTS),
        "cc": rng.choice(_TEXTS),
        "full_path": rng.choice(["top\\", "top\\", "x"]) + rng.choice(_FOLDER_NAMES),
        "conversation_id": (
            "form"
            if is_hot_key
            else rng.choice([None, "<NA>", f"c{rng.randrange(80)}"])
        ),
        **{
            flag: rng.random() < 0.3
            for flag in ("is_final_reply", "is_direct_reply", "is_media", "is_crm")
        },
        "month": rng.choice([1, 2, 12]),
        "archive_year": rng.choice([2018, 2020, 2021]),
    }


def _random_json_line(rng: random.Random, row: dict) -> str | None:
    fields = {name: row[name] for name in ITEM_SCHEMA.names} | {
        "sent_on": row["sent_on"] and row["sent_on"].isoformat()
    }
    mutations = [
        {"item_class": "43"},
        {"message_id": 1.5},
        {"folder_path": 5},
        {"recipient_addresses": ["a", 1]},
    ]
    mutations += [
        {"sent_on": "2024-02-30T10:00:00"},
        {"sent_on": "2024-02-03"},
        {"extra": {"a": [1]}},
    ]
    line = json.dumps(
        fields | rng.choice(mutations + [{}] * 14), ensure_ascii=rng.random() < 0.5
    )
    return rng.choice(
        [
            None,
            " ",
            line[:-1],
            line + " x",
            line + line,
            f"[{line}]",
            "null",
            *[line] * 20,
        ]
    )


def _random_csv_file(rng: random.Random, file_index: int, messages: list[dict]) -> dict:
    records = []
    for row in rng.sample(messages, rng.choice([0, 20, 20])):
        record = [
            row["sent_at"].strftime("%Y/%m/%d %H:%M:%S"),
            *list(row.values())[1:13],
            f"{row['month']:02d}",
        ]
        position, value = rng.choice(_CSV_MUTATIONS)
        mutated_record = [*record[:position], value, *record[position + 1 :]]
        records.append(
            rng.choice([record[:-1], [*record, ""], mutated_record, *[record] * 12])
        )
    content = make_csv_text(records)
    drop_chars = rng.choice([0, 0, 2, 3, rng.randrange(4, 90)]) if records else 0
    name = rng.choice(["{}.csv", "_{} 100%.csv", "../{}.gz"]).format(file_index)
    return {
        "file_name": name,
        "archive_year": 2017 + file_index % 2,
        "content": content[: len(content) - drop_chars],
    }
