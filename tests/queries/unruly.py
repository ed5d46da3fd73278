"""Generate a small archive of edge cases: hot keys, ties, window boundaries, late rows and malformed records.

All data, including the malformed text, is synthetic.
"""

import random
from itertools import pairwise

from tests.support import make_access_row, at, make_access_burst

# Arrival times of the three deliveries, in seconds. The first has no invalid rows, and the last follows an idle gap.
_DELIVERY_START_TIMES = (0, 600, 2400)

_USER_NAMES = [
    "ann",
    "Ann",
    "ａｎｎ",
    "anne",
    "bob",
    "bob\t",
    "guest",
    "é",
    "e\u0301",
    "𝔞😀",
    "😀",
    "\ufeffx",
    "l" * 300,
]
_MALFORMED_LINES = [
    None,
    "",
    " ",
    "7",
    "7  ann",
    " 7 ann",
    "x ann",
    "1.5 ann",
    "7 ann bob",
    "9223372036854775808 ann",
]
_PRODUCTS = ["", " p", 'q"\\', "商品", "a:b", *(f"p{number}" for number in range(14))]
_MALFORMED_VALUES = [
    None,
    b"",
    b"\xff::1::1::1::1::1",
    b"p::1::1::1::1",
    b"p::NaN::1::1::1::1",
    b"p::1::1::1::1::-1",
]
_WORDS = ["a", "a", "a", "A", "b", " b", "", "", '"c', "é，ü"]


def generate_denylists(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for the three denylist tables."""
    rng = random.Random(seed)
    names = [*_USER_NAMES, "flood", "flood", "", None]
    change_types = ["add", "add", "remove", "remove", "ADD", None]
    timestamps = [
        None,
        *map(at, (-5, 0, 30, 300, 599.999999, 600, 900, 1200, 2500, 9000)),
    ]
    changes = [
        (
            change_id,
            rng.choice([1, 2, None]),
            rng.choice(names),
            rng.choice(change_types),
            rng.choice(timestamps),
        )
        for change_id in range(120)
    ]
    entries = [
        (1, "ann"),
        (1, "ann"),
        (5, "ann"),
        (None, "é"),
        (2, None),
        (None, None),
        (3, ""),
        (4, " BOB "),
    ]
    return {
        "denylist_lines": [
            (line,)
            for line in (
                "\ufeffx",
                "bob",
                "bob",
                "",
                "# ann",
                "anne\nguest",
                "Ann\r",
                "é",
            )
        ],
        "denylist_entries": [
            *entries,
            (6, "a😀"),
            (8, "l" * 299),
            (99, "link0"),
            (98, "link10"),
        ],
        "denylist_changes": changes + changes[:10],
    }


def deliveries(seed: int) -> list[dict[str, list[tuple]]]:
    """Generate rows for the three feeds, grouped by delivery."""
    rng = random.Random(seed)
    return [
        {
            "access_lines": _generate_access_lines(rng, start),
            "behavior_messages": _generate_messages(rng, start),
            "word_lines": _generate_word_lines(rng, start),
        }
        for start in _DELIVERY_START_TIMES
    ]


def cut(delivery: dict[str, list[tuple]]) -> tuple[dict, dict]:
    """Split a delivery into rows that arrived by a mid-tick cutoff and rows that arrived after it."""
    arrival_times = sorted(row[-1] for row in delivery["behavior_messages"])
    cutoffs = [
        ts
        for ts, next_ts in pairwise(arrival_times)
        if ts < next_ts and ts.timestamp() // 5 == next_ts.timestamp() // 5
    ]
    cutoff = cutoffs[len(cutoffs) // 2]
    return tuple(
        {
            feed: [row for row in rows if (row[-1] <= cutoff) == is_early]
            for feed, rows in delivery.items()
        }
        for is_early in (True, False)
    )


def _random_timestamps(rng: random.Random, start: int) -> tuple[float, float]:
    """Return a random event time and arrival time, usually on or near a tick boundary."""
    arrival_time = start + rng.randrange(0, 600, 5) + rng.choice([0, 0, 1.5, 4.999])
    return (
        arrival_time - rng.choice([0, 0, 0, 0, 5, 30, 60, 300, 700, -5]),
        arrival_time,
    )


def _generate_access_lines(rng: random.Random, start: int) -> list[tuple]:
    def generate_line() -> str:
        return (
            rng.choice(["1", "+1", "\t2", "3", "-3", "4", "5000000000"])
            + " "
            + rng.choice(_USER_NAMES)
        )

    rows = [
        make_access_row(
            generate_line() + rng.choice(["", "  "]), *_random_timestamps(rng, start)
        )
        for _ in range(150)
    ]
    rows += [
        make_access_row("7 flood", *_random_timestamps(rng, start)) for _ in range(220)
    ]
    for _ in range(20):
        event_time, arrival_time = _random_timestamps(rng, start)
        rows += make_access_burst(
            generate_line(),
            event_time - rng.choice([0, 0.5]),
            rng.choice([9, 10, 11, 25]),
            arrival_time,
        )
    # This visitor's windows span two deliveries.
    rows += make_access_burst(
        f"8 edge{start}", start - 20, 6, arrived=start
    ) + make_access_burst(f"8 edge{start + 600}", start + 575, 6)
    rows += [
        make_access_row(
            f"{100 + step // 2} link{(step + 1) // 2}", *_random_timestamps(rng, start)
        )
        for step in range(30)
    ]
    rows += make_access_burst("9 before-1970", -2e9, arrived=start)
    if start:
        rows += [
            make_access_row(malformed_line, *_random_timestamps(rng, start))
            for malformed_line in _MALFORMED_LINES
        ] + [make_access_row("9 timeless", None, start)]
    return rows + rows[:15]


def _generate_messages(rng: random.Random, start: int) -> list[tuple]:
    def generate_message(
        product: str, sender: bytes | None, event_time: float, arrival_time: float
    ) -> tuple:
        metrics = (
            rng.choice("0135"),
            rng.choice([" 2.5", "1e1", ".5", "40"]),
            rng.choice("01"),
        )
        millis = round(at(event_time).timestamp() * rng.choice([1000] * 30 + [1]))
        fields = [product, *metrics, rng.choice(["0", "0", "+2", "-1"]), str(millis)]
        return (
            sender,
            ("::".join(fields) + rng.choice(["", "", "::"])).encode(),
            at(arrival_time),
        )

    senders = [None, b"\xff", b"", b"flood", *(name.encode() for name in _USER_NAMES)]
    products = rng.choices(_PRODUCTS, k=50) + ["hot"] * 40
    messages = [
        generate_message(product, rng.choice(senders), *_random_timestamps(rng, start))
        for product in products
    ]
    messages += [
        generate_message("pushed", b"flood", start + second, start + second)
        for second in range(14)
    ]
    if start:
        messages += [(b"bob", value, at(start + 7)) for value in _MALFORMED_VALUES]
    messages += [(None, b"resent::1::1::0::0::1740830400000", at(start + 9))] * 2
    rows = [
        (start * 1000 + index * 2 - index % 3 % 2, index // 70, *message)
        for index, message in enumerate(messages)
    ]
    return rows + rows[:5]


def _generate_word_lines(rng: random.Random, start: int) -> list[tuple]:
    lines = [",".join(rng.choices(_WORDS, k=rng.randrange(8))) for _ in range(80)]
    lines += [None, ",,,", ",".join(f"w{number}" for number in range(40))]
    return [
        make_access_row(line, *_random_timestamps(rng, start)) for line in lines
    ] + [make_access_row("timeless", None, start)]
