"""Small tracker tables covering edge cases. All names, addresses and malformed text are synthetic test data."""

import random

from tests.rows import at, change, ticket
from ticketloom.functions.times import DAY, HOUR, SECOND

NOW = at("2014-03-01 12:00")

TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "one\r\ntwo\rthree\n",
    "<b>&amp;]]></ticket>",
]
TEXTS += ["bell\x07\x00", "\x1b", "Überhang 北 🙂", "\ufffd", "$1 $projectname$"]
NUMBERS = [
    None,
    "",
    " ",
    "0",
    "0",
    "0.0",
    "2",
    "8",
    "13.25",
    " 2 ",
    ".5",
    "3.",
    "-1",
    "+4",
    "1e1",
]
NUMBERS += ["1.2.3", "2d", "NaN", "４", "7\n", "0.125", "1234.5", "99999999999"]
USERS = [None, "", " ", "ann", "Ann", "bob", "cy", "robot", "robot", "nobody"]
VERSIONS = [
    None,
    "",
    "2.4",
    "2.4.1",
    "02.04.1",
    "v2.4.1-rc2",
    "1.2.34",
    "1.2.3.4",
    "1.2.99999999999",
    "1.2.3\nnext",
]
LISTS = [
    None,
    "",
    ",;",
    "ann",
    "ann, bob;;cy dee",
    " , ann,ann ",
    "imported",
    "imported; ui",
    "\x07,a\r\nb",
    "\tui",
]
STATUSES = [
    None,
    "",
    "?",
    "new",
    "new",
    "assigned",
    "accepted",
    "review",
    "Testing",
    "testing",
    "integration",
]
STATUSES += ["closed", "closed", "done", "trial", "trial", "converted"]

COLUMN_VALUES = {
    "type": [None, "", "defect", "defect", "task", "request", "Defect"],
    "component": [None, "", "portal", "Portal", 'R&D "<lab>"'],
    "severity": [None, "", "serious"],
    "priority": [None, "", "high", "low"],
    "owner": USERS,
    "reporter": USERS,
    "cc": LISTS,
    "version": VERSIONS,
    "milestone": [
        None,
        "",
        "Heron (v2.4)",
        "Heron (v2.4) sprint 1",
        "Heron (v2x4)",
        "heron (v2.4)",
        "review",
    ],
    "status": STATUSES,
    "resolution": [None, None, None, "", "fixed"],
    "summary": TEXTS,
    "description": [*TEXTS, "long " * 10_000],
    "keywords": LISTS,
}
CUSTOM_VALUES = {
    **dict.fromkeys(
        ["effort", "estimatedhours", "totalhours", "remaininghours"], NUMBERS
    ),
    **dict.fromkeys(["TotalHours", "story_points"], NUMBERS),
    **dict.fromkeys(["requested_id", "reportfile", "support_tier", "severity"], TEXTS),
    "resolvedinversion": VERSIONS,
    "qualityassurancecontact": USERS,
    "due_date": [
        None,
        "",
        "2014-02-28",
        " 2014-03-01 ",
        "2014-02-30",
        "2014-2-8",
        "0000-01-01",
        "2014-01-31 17:00",
    ],
}
FIELD_VALUES = {
    **CUSTOM_VALUES,
    **COLUMN_VALUES,
    "comment": [*TEXTS, "closed"],
    "Status": STATUSES,
}
EDITED_FIELDS = [
    *FIELD_VALUES,
    *["status"] * 12,
    *["remaininghours"] * 8,
    *["milestone", "resolution", "type"] * 3,
]

TIMESHEET_LINES = [
    None,
    "",
    " ",
    "ticket,time_started,seconds_worked,note",
    "1,2,3,plain",
    "1,2,3,plain",
    '"1","-2","003",""',
]
TIMESHEET_LINES += [
    '1,2,3,"a ""b"", c\\"',
    "1,2,3,",
    "1,2,3",
    "1,2,3,a,b",
    '1,2,3,"open',
    '1,2,3,a"b',
    " 1,2,3,x",
    "+1,2,3,x",
]
TIMESHEET_LINES += [
    "1,2,,x",
    "1,2,9223372036854775808,x",
    "1,2,-9223372036854775808, x ",
    "1,2,3,two\nlines\n",
    "１,2,3,x",
]
TIMESHEET_LINES += ['1,2,3,""""', '1,2,3,"x"\n', '1,2,3,"' + 'many "" ' * 10_000 + '"']


def _random_timestamp(rng: random.Random) -> int:
    """Return a timestamp from mid-December to just after ``NOW``, often at or near a day, hour or second boundary."""
    day = at("2013-12-12") + rng.choice([*range(25), *range(81)]) * DAY
    hour = rng.choice([0, 0, 12, 12, rng.randrange(24)]) * HOUR
    return (
        day
        + hour
        + rng.choice([0, 0, -1, 1, 400, 999, SECOND, -SECOND, rng.randrange(HOUR)])
    )


def generate_messy_tables(seed: int, n_tickets: int = 120) -> dict[str, list[tuple]]:
    """Generate rows for every table. Only key and required-column constraints are guaranteed to hold."""
    rng = random.Random(seed)
    ticket_ids = [*range(1, n_tickets - 2), -4, 2**40, 2**62]
    ids_with_orphans = [*ticket_ids, 900_001, 900_002]
    skewed_ids = [*ids_with_orphans, *[1] * (n_tickets // 2)]

    ticket_rows = []
    for ticket_id in ticket_ids:
        values = {name: rng.choice(choices) for name, choices in COLUMN_VALUES.items()}
        created = at("2013-12-12") if ticket_id == 1 else _random_timestamp(rng)
        if ticket_id % 3 == 0:
            offset = rng.choice([0, 1, -1, SECOND, -SECOND, -HOUR, -HOUR])
            created = (
                NOW
                - rng.choice([15, 16, 18, 25, 26, 30, 30, 30, 31, 33, 35]) * DAY
                + offset
            )
            values["status"] = "trial"
        ticket_rows.append(
            ticket(ticket_id, created, changetime=_random_timestamp(rng), **values)
        )

    changes = {}
    for _ in range(n_tickets * 12):
        ticket_id, ts = rng.choice(skewed_ids), _random_timestamp(rng)
        delay = rng.choice(
            [*[SECOND] * 10, DAY, DAY + 1, 7 * DAY, 7 * DAY + 1, 12 * DAY, -20 * DAY]
        )
        for field in rng.sample(EDITED_FIELDS, rng.randint(1, 3)):
            changes[ticket_id, ts, field] = change(
                ticket_id, ts, field, *rng.choices(FIELD_VALUES[field], k=2), delay
            )
    change_log = [*changes.values(), *rng.choices(list(changes.values()), k=n_tickets)]

    time_entries = [
        (
            rng.choice(skewed_ids),
            _random_timestamp(rng) // SECOND,
            rng.choice([None, 0, -900, 61, 900, 3600, 30_000]),
        )
        for _ in range(n_tickets * 6)
    ]
    link_types = ["parent", "blocks", "duplicates", "Parent"]
    links = [
        (
            rng.choice(ids_with_orphans),
            rng.choice(ids_with_orphans),
            rng.choice(link_types),
        )
        for _ in range(n_tickets * 4)
    ]
    for link_type in ("parent", "blocks", "duplicates"):
        links += [
            (ticket_id, ticket_id + 1, link_type) for ticket_id in range(20, 40)
        ] + [(40, 30, link_type), (5, 5, link_type)]
    target_ids = [None, 900_001, 900_002, 900_003, *ticket_ids[:30]]
    updates = [
        (rng.choice(target_ids), rng.choice([None, "closed"]), rng.choice(USERS), None)
        for _ in range(40)
    ]

    return {
        "ticket": ticket_rows,
        "ticket_change": rng.sample(change_log, len(change_log)),
        "ticket_custom": [
            (ticket_id, name, rng.choice(choices))
            for ticket_id in ids_with_orphans
            for name, choices in CUSTOM_VALUES.items()
            if rng.random() < 0.85
        ],
        "session_attribute": [
            *[("ann", "name", name) for name in ("Ann", "\ufffdnn", "🙂 Ann", None)],
            *[
                ("ann", "email", address)
                for address in ("ann@example.org", "Ann@example.org", "ann@example.org")
            ],
            *[
                ("bob", "name", ' Bob "B"\t<qa>\n'),
                ("bob", "email", None),
                ("cy", "name", ""),
                ("cy", "Email", "x"),
            ],
            *[
                ("robot", "email", ""),
                ("", "name", "Empty"),
                ("", "email", "empty@example.org"),
            ],
        ],
        "ticket_time": [*time_entries, *rng.sample(time_entries, 40)],
        "ticket_links": [*links, *rng.sample(links, 40)],
        "ticket_updates": [*updates, *updates[:10]],
        "worklog_lines": [
            (line_no, f"sheet{line_no % 2}.csv", line)
            for line_no, line in enumerate(TIMESHEET_LINES)
        ],
        "closed_statuses": [
            ("defect", "closed"),
            ("task", "closed"),
            ("task", "done"),
            ("task", "done"),
            ("", ""),
        ],
        "field_specs": [
            *[
                ("effort", "text", "float"),
                ("story_points", "text", "integer"),
                ("due_date", "date", None),
            ],
            *[
                ("support_tier", "select", "integer"),
                ("severity", "text", None),
                ("never_used", "text", "float"),
            ],
        ],
        "templates": [
            ("reminder", "<p>#$ticketid$ $projectname$ $ticketid$</p>"),
            ("ended", "$projectname$ $other$"),
        ],
    }
